SELECT
    device_pk,
    vendor.name AS os_vendor,
    os.category_name AS os_category,
    if(os_version <> '', os_name || ' - ' || os_version, os_name) AS os_name,
    os_version,
    os_version_no AS os_version_number,
    lifecycle.eol AS os_end_of_life,
    lifecycle.eos AS os_end_of_support
FROM devices
LEFT JOIN lookups os ON os.kind = 'os' AND os.lookup_pk = devices.os_fk
LEFT JOIN lookups vendor ON vendor.kind = 'vendor' AND vendor.lookup_pk = os.vendor_fk
LEFT JOIN lookups lifecycle
    ON lifecycle.kind = 'oseoleos'
    AND lifecycle.os_fk = devices.os_fk
    AND lifecycle.version = os_version
