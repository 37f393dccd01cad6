SELECT
    'hardware_models-20250701020000.csv' AS snapshot,
    hardware.lookup_pk AS hardware_pk,
    hardware.name AS model,
    vendor.name AS manufacturer,
    count(*) AS devices,
    count(*) FILTER (in_service) AS in_service_devices
FROM devices
JOIN lookups hardware ON hardware.kind = 'hardware' AND hardware.lookup_pk = hardware_fk
LEFT JOIN lookups vendor ON vendor.kind = 'vendor' AND vendor.lookup_pk = hardware.vendor_fk
GROUP BY ALL
