WITH earlier AS (FROM discoveries WHERE received_at < TIMESTAMP '2025-06-24'),
reports AS (
    (WITH discoveries AS (FROM earlier) SELECT 'removed' AS change, * FROM ${device_report})
    UNION ALL
    SELECT 'added', * FROM ${device_report}
)
SELECT device_pk, column_name, value, min(change) AS change
FROM (SELECT device_pk, COLUMNS(* EXCLUDE (device_pk))::VARCHAR FROM reports)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (device_pk, change))))
GROUP BY device_pk, column_name, value
HAVING count(DISTINCT change) = 1
