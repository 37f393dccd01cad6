WITH texts AS (
    SELECT
        file_name,
        record_no,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN fields
        ] AS t
    FROM ${split_records}
    WHERE well_quoted AND len(fields) = 7 AND file_name IN (
        SELECT file_name
        FROM export_records
        WHERE record_no = 0
            AND record_text = 'device_pk,last_edited,name,in_service,ram,bios_release_date,notes'
    )
)
SELECT
    file_name,
    record_no,
    try_cast(t[1] AS BIGINT) AS device_pk,
    try_cast(t[2] AS TIMESTAMP) AS last_edited,
    t[3] AS name,
    try_cast(t[4] AS BOOLEAN) AS in_service,
    try_cast(t[5] AS DOUBLE) AS ram,
    try_cast(t[6] AS DATE) AS bios_release_date,
    t[7] AS notes
FROM texts
WHERE t[1] SIMILAR TO '\d{1,18}'
    AND coalesce(t[2], '') SIMILAR TO '|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
    AND coalesce(t[2], '') = coalesce(last_edited::VARCHAR, '')
    AND coalesce(lower(t[4]), '') IN ('', 'true', 'false')
    AND coalesce(t[5], '') SIMILAR TO '|\d+(\.\d+)?'
    AND coalesce(t[6], '') SIMILAR TO '|\d{4}-\d\d-\d\d'
    AND coalesce(t[6], '') = coalesce(bios_release_date::VARCHAR, '')
