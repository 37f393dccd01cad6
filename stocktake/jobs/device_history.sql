WITH present AS (
    SELECT
        *,
        run_no - row_number() OVER (
            PARTITION BY device_pk, name, in_service, service_level, os_name, os_version, total_cpus
            ORDER BY run_no
        ) AS stretch
    FROM (SELECT DISTINCT * FROM device_snapshots)
    JOIN ${snapshot_runs} USING (snapshot_at)
)
SELECT
    device_pk,
    row_number() OVER (PARTITION BY device_pk ORDER BY min(snapshot_at))::INTEGER AS version_no,
    min(snapshot_at) AS valid_from,
    last(next_run ORDER BY snapshot_at) AS valid_to,
    name, in_service, service_level, os_name, os_version, total_cpus
FROM present
GROUP BY device_pk, name, in_service, service_level, os_name, os_version, total_cpus, stretch
