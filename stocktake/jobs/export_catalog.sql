WITH sizes AS (
    SELECT
        file_name,
        regexp_extract(file_name, '(?s)^(.+)-(\d{14})\.csv\z', ['query', 'stamp']) AS parts,
        count(DISTINCT record_no) FILTER (record_no > 0) AS records
    FROM export_records
    GROUP BY file_name
),
files AS (
    SELECT
        *,
        try_strptime(parts.stamp, '%Y%m%d%H%M%S') AS parsed,
        (strftime(parsed, '%Y%m%d%H%M%S') = parts.stamp AND year(parsed) > 0) IS TRUE AS regular
    FROM sizes
)
SELECT
    file_name,
    if(regular, parts.query, NULL) AS query_name,
    if(regular, parsed, NULL) AS run_at,
    records,
    (run_at = max(run_at) OVER (PARTITION BY query_name)) IS TRUE AS is_latest,
    if(regular, records - lag(records) OVER (PARTITION BY query_name ORDER BY run_at), NULL)
        AS record_change
FROM files
