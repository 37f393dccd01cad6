SELECT
    device_pk,
    snapshot_at,
    lag(snapshot_at) OVER timeline AS previous_at,
    lag(os_name) OVER timeline AS old_os_name,
    lag(os_version) OVER timeline AS old_os_version,
    os_name,
    os_version
FROM (SELECT DISTINCT * FROM device_snapshots)
WINDOW timeline AS (PARTITION BY device_pk ORDER BY snapshot_at)
QUALIFY previous_at IS NOT NULL
    AND (os_name IS DISTINCT FROM old_os_name OR os_version IS DISTINCT FROM old_os_version)
