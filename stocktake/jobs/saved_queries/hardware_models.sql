-- The hardware models in use, with their maker and number of devices.
WITH usage AS (
    SELECT hardware_fk, count(*) AS devices, count_if(in_service) AS in_service_devices
    FROM view_device_v2
    GROUP BY hardware_fk
)
SELECT
    hardware.hardware_pk,
    hardware.name AS model,
    vendor.name AS manufacturer,
    usage.devices,
    usage.in_service_devices
FROM usage
JOIN view_hardware_v2 AS hardware ON hardware.hardware_pk = usage.hardware_fk
LEFT JOIN view_vendor_v1 AS vendor ON vendor.vendor_pk = hardware.vendor_fk
