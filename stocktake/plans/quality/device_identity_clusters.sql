WITH RECURSIVE numbers AS (
    SELECT device_pk, 'serial' AS scheme, lower(trim(serial_no, ' ')) AS number FROM devices
    UNION ALL
    SELECT device_pk, 'asset', lower(trim(asset_no, ' ')) FROM devices
),
ties AS (
    SELECT device_pk AS a, min(device_pk) OVER (PARTITION BY scheme, number) AS b
    FROM numbers
    WHERE number NOT IN ('', 'n/a', 'unknown')
),
reached (device_pk, origin) AS (
    SELECT device_pk, device_pk FROM devices
    UNION
    SELECT b, origin
    FROM reached
    JOIN (SELECT a, b FROM ties UNION SELECT b, a FROM ties) ON a = device_pk AND origin < b
)
SELECT
    device_pk,
    first(device_pk) OVER (PARTITION BY origin ORDER BY last_edited DESC NULLS LAST, device_pk)
        AS survivor_pk,
    count(*) OVER (PARTITION BY origin) AS cluster_size,
    device_pk <> survivor_pk AS is_duplicate
FROM (SELECT device_pk, min(origin) AS origin FROM reached GROUP BY device_pk)
JOIN devices USING (device_pk)
