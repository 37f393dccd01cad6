SELECT
    ipaddress_pk,
    devices.name AS "Device Name",
    split_part(ip_address, '/', 1) AS "Host",
    address AS "Address",
    rack_row AS "Row",
    rack.name AS "Rack"
FROM ip_addresses
JOIN ${prefixed_addresses} USING (ipaddress_pk, device_fk)
JOIN devices ON device_pk = device_fk AND in_service
LEFT JOIN lookups rack ON kind = 'rack' AND lookup_pk = calculated_rack_fk
