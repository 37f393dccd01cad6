WITH counted AS (
    SELECT device_pk, os_fk, kinds.kind, count(device_fk) AS findings
    FROM (FROM devices WHERE os_fk IS NOT NULL)
    JOIN (VALUES ('software'), ('service')) kinds (kind) ON true
    LEFT JOIN discoveries ON device_fk = device_pk AND discoveries.kind = kinds.kind
    GROUP BY ALL
),
centred AS (
    SELECT *, median(findings) OVER (PARTITION BY os_fk, kind) AS peer_median FROM counted
)
SELECT
    device_pk,
    kind,
    findings,
    peer_median,
    median(abs(findings - peer_median)) OVER (PARTITION BY os_fk, kind) AS peer_spread,
    (findings - peer_median) / greatest(peer_spread, 1) AS score
FROM centred
QUALIFY count(*) OVER (PARTITION BY os_fk, kind) >= 10 AND abs(score) >= 5
