SELECT
    snapshot_at,
    row_number() OVER (ORDER BY snapshot_at) AS run_no,
    lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_run
FROM device_snapshots
GROUP BY snapshot_at
