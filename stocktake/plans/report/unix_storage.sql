WITH disks AS (
    SELECT DISTINCT link.device_fk, fstype_name, capacity, free_capacity, unix_local, unix_remote
    FROM device_resources link
    JOIN ${classified_mounts} ON mountpoint_pk = resource_fk
    WHERE lower(relation) = 'mountpoint' AND link.device_fk IS NOT NULL AND style = 'NIX'
)
SELECT
    device_fk,
    round(coalesce(sum(capacity) FILTER (unix_local), 0) / 1024)::BIGINT AS local_size_gb,
    round(coalesce(sum(free_capacity) FILTER (unix_local), 0) / 1024)::BIGINT AS local_free_gb,
    round(coalesce(sum(capacity) FILTER (unix_remote), 0) / 1024)::BIGINT AS remote_size_gb,
    round(coalesce(sum(free_capacity) FILTER (unix_remote), 0) / 1024)::BIGINT AS remote_free_gb,
    'NIX' AS mp_type
FROM disks
GROUP BY device_fk
HAVING bool_or(unix_local)
