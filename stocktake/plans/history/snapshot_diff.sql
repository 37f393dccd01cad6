WITH placed AS (SELECT DISTINCT * FROM device_snapshots JOIN ${snapshot_runs} USING (snapshot_at)),
compared AS (
    SELECT
        coalesce(later.snapshot_at, earlier.next_run) AS snapshot_at,
        coalesce(later.device_pk, earlier.device_pk) AS device_pk,
        CASE
            WHEN earlier.device_pk IS NULL THEN 'added'
            WHEN later.device_pk IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change,
        concat_ws(
            ',',
            if(earlier.name IS DISTINCT FROM later.name, 'name', NULL),
            if(earlier.in_service IS DISTINCT FROM later.in_service, 'in_service', NULL),
            if(earlier.service_level IS DISTINCT FROM later.service_level, 'service_level', NULL),
            if(earlier.os_name IS DISTINCT FROM later.os_name, 'os_name', NULL),
            if(earlier.os_version IS DISTINCT FROM later.os_version, 'os_version', NULL),
            if(earlier.total_cpus IS DISTINCT FROM later.total_cpus, 'total_cpus', NULL)
        ) AS differences
    FROM (FROM placed WHERE next_run IS NOT NULL) earlier
    FULL JOIN (FROM placed WHERE run_no > 1) later
        ON later.device_pk = earlier.device_pk AND later.snapshot_at = earlier.next_run
)
SELECT snapshot_at, device_pk, change, if(change = 'changed', differences, NULL) AS changed_columns
FROM compared
WHERE change <> 'changed' OR differences <> ''
