WITH present AS (
    SELECT DISTINCT device_pk, snapshot_at, next_run, [os_name, os_version] AS release
    FROM device_snapshots
    JOIN ${snapshot_runs} USING (snapshot_at)
),
now AS (SELECT device_pk, snapshot_at, release FROM present),
carried AS (SELECT device_pk, next_run AS snapshot_at, release FROM present),
movements AS (
    SELECT *, 'present' AS movement FROM now
    UNION ALL
    SELECT *, 'arrived' FROM (FROM now EXCEPT FROM carried)
    UNION ALL
    SELECT *, 'departed' FROM (FROM carried EXCEPT FROM now)
)
SELECT
    snapshot_at,
    release[1] AS os_name,
    release[2] AS os_version,
    count(*) FILTER (movement = 'present') AS devices,
    devices / sum(devices) OVER (PARTITION BY snapshot_at) AS fleet_share,
    count(*) FILTER (movement = 'arrived') AS arrived,
    count(*) FILTER (movement = 'departed') AS departed
FROM (FROM (SELECT DISTINCT snapshot_at FROM now), (SELECT DISTINCT release FROM now))
LEFT JOIN movements USING (snapshot_at, release)
GROUP BY snapshot_at, release
