SELECT
    strftime(snapshot_at, 'devices-%Y%m%d%H%M%S.csv') AS snapshot,
    count(*) AS records,
    count(*) FILTER (in_service) AS in_service_devices,
    count(*) - count(name) AS unnamed_devices,
    max(last_edited) AS newest_edit
FROM (SELECT DISTINCT * FROM device_snapshots)
GROUP BY snapshot_at
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY snapshot)
