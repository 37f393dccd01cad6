WITH dated AS (
    SELECT device_pk, os_name, service_level, cores, min(eol) AS eol, min(eos) AS eos
    FROM ${sized_devices} device
    LEFT JOIN lookups ON kind = 'oseoleos' AND lookups.os_fk = device.os_fk AND version = os_version
    WHERE in_service
    GROUP BY ALL
)
SELECT
    os_name,
    service_level,
    CASE
        WHEN eos < DATE '2025-07-01' THEN 'unsupported'
        WHEN eol < DATE '2025-07-01' THEN 'end_of_life'
        WHEN eos IS NULL AND eol IS NULL THEN 'unknown'
        ELSE 'supported'
    END AS status,
    count(*) AS devices,
    coalesce(sum(cores), 0)::BIGINT AS cores,
    min(eos) AS earliest_eos
FROM dated
GROUP BY ALL
