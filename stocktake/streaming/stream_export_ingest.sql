SELECT device_pk, last_edited, name, in_service, ram, bios_release_date, notes, file_name, record_no
FROM ${csv_export_load}
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_pk ORDER BY last_edited DESC NULLS LAST, file_name DESC, record_no DESC
)
