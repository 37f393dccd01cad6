SELECT
    date_trunc('month', seen_at)::DATE AS month_start,
    kind,
    snapshot_at IS NOT NULL AS has_snapshot,
    service_level,
    count(*) AS findings,
    count(DISTINCT device_fk) AS devices
FROM (FROM discoveries WHERE device_fk IS NOT NULL AND seen_at IS NOT NULL)
ASOF LEFT JOIN device_snapshots ON device_pk = device_fk AND seen_at >= snapshot_at
GROUP BY ALL
