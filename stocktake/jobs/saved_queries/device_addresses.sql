-- The addresses of in-service devices, with the rack to look for each device in.
SELECT
    ip.ipaddress_pk,
    device.name AS "Device Name",
    host(ip.ip_address) AS "Host",
    address_text(ip.ip_address) AS "Address",
    rack.row AS "Row",
    rack.name AS "Rack"
FROM view_ipaddress_v1 AS ip
JOIN view_device_v2 AS device ON device.device_pk = ip.device_fk
LEFT JOIN view_rack_v1 AS rack ON rack.rack_pk = device.calculated_rack_fk
WHERE device.in_service
