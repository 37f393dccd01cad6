WITH offers AS (
    SELECT *, false AS from_source FROM devices
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS from_source
    FROM device_snapshots
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM device_snapshots)
)
SELECT
    device_pk, last_edited, name, in_service, service_level, os_name, os_version, total_cpus,
    CASE count(*) OVER (PARTITION BY device_pk)
        WHEN 1 THEN if(from_source, 'inserted', 'absent')
        ELSE if(from_source, 'updated', 'kept')
    END AS action
FROM offers
QUALIFY row_number() OVER (PARTITION BY device_pk ORDER BY last_edited DESC NULLS LAST, from_source)
    = 1
