WITH files AS (
    SELECT
        file_name,
        any_value(record_text) FILTER (record_no = 0) AS first_record,
        count(*) FILTER (record_no > 0) AS deliveries
    FROM export_records
    GROUP BY file_name
)
SELECT
    file_name,
    CASE
        WHEN first_record IS NULL THEN 'missing'
        WHEN first_record = 'device_pk,last_edited,name,in_service,ram,bios_release_date,notes'
            THEN 'ok'
        ELSE 'different'
    END AS header,
    count(record_no) AS records,
    deliveries - records AS repeats,
    coalesce(max(record_no), 0) - records AS missing,
    count(*) FILTER (NOT well_quoted) AS bad_quoting,
    count(*) FILTER (well_quoted AND len(fields) < 7) AS too_short,
    count(*) FILTER (well_quoted AND len(fields) > 7) AS too_long
FROM files
LEFT JOIN ${split_records} USING (file_name)
GROUP BY file_name, first_record, deliveries
