WITH instances AS (
    SELECT device_fk
    FROM cloud_instances
    QUALIFY instance_id IS NULL
        OR cloudinstance_pk = max(cloudinstance_pk) OVER (PARTITION BY instance_id)
)
SELECT device_pk, name, in_service, service_level, cores, ram_mb, storage.*, cloud.*, costs.*
FROM ${sized_devices},
LATERAL (
    SELECT
        coalesce(sum(total_space), 0)::BIGINT AS local_size_gb,
        coalesce(sum(total_free_space), 0)::BIGINT AS local_free_gb
    FROM ${storage_summary}
    WHERE device_fk = device_pk
) storage,
LATERAL (SELECT count(*) AS cloud_instances FROM instances WHERE device_fk = device_pk) cloud,
LATERAL (
    SELECT coalesce(sum(allocated_cost), 0)::DECIMAL(28, 2) AS allocated_cost
    FROM ${device_cost_allocation}
    WHERE device_fk = device_pk
) costs
