WITH moments AS (
    SELECT
        device_fk,
        seen_at,
        count(*) AS findings,
        count(*) FILTER (kind = 'software') AS software_findings,
        seen_at > lag(seen_at) OVER (PARTITION BY device_fk ORDER BY seen_at) + INTERVAL 30 MINUTE
            AS starts_scan
    FROM discoveries
    WHERE device_fk IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY device_fk, seen_at
)
SELECT
    device_fk,
    min(seen_at) AS scan_start,
    max(seen_at) AS scan_end,
    sum(findings)::BIGINT AS findings,
    sum(software_findings)::BIGINT AS software_findings
FROM (
    SELECT *, count(*) FILTER (starts_scan) OVER (PARTITION BY device_fk ORDER BY seen_at) AS scan
    FROM moments
)
GROUP BY device_fk, scan
