WITH RECURSIVE links AS (
    SELECT DISTINCT link.device_fk, mountpoint_pk, capacity
    FROM device_resources link
    JOIN mountpoints ON mountpoint_pk = resource_fk
    WHERE lower(relation) = 'mountpoint' AND link.device_fk IS NOT NULL
),
ties AS (SELECT device_fk AS a, min(device_fk) OVER (PARTITION BY mountpoint_pk) AS b FROM links),
reached (device_fk, origin) AS (
    SELECT device_fk, device_fk FROM links
    UNION
    SELECT b, origin
    FROM reached
    JOIN (SELECT a, b FROM ties UNION SELECT b, a FROM ties) ON a = device_fk AND origin < b
),
members AS (SELECT device_fk, min(origin) AS group_device_fk FROM reached GROUP BY device_fk),
storage AS (
    SELECT
        group_device_fk,
        count(*) AS group_mounts,
        coalesce(sum(capacity), 0)::BIGINT AS group_capacity_mb
    FROM (SELECT DISTINCT group_device_fk, mountpoint_pk, capacity FROM members NATURAL JOIN links)
    GROUP BY group_device_fk
)
SELECT
    device_fk,
    group_device_fk,
    count(*) OVER (PARTITION BY group_device_fk) AS group_devices,
    group_mounts,
    group_capacity_mb
FROM members
JOIN storage USING (group_device_fk)
