SELECT
    'all_devices-20250701020000.csv' AS snapshot,
    row_number() OVER (ORDER BY "Device_Name" NULLS LAST, device_pk) AS record_no,
    device_pk,
    "Device_Name" AS device_name
FROM ${device_report}
