WITH ties AS (
    SELECT vendor_fk, device_pk, kind AS role
    FROM devices
    JOIN lookups ON kind = 'hardware' AND lookup_pk = hardware_fk
    UNION
    SELECT vendor_fk, device_pk, kind
    FROM devices
    JOIN lookups ON kind = 'os' AND lookup_pk = devices.os_fk
    UNION
    SELECT vendor_fk, device_pk, 'cpu'
    FROM devices
    JOIN discoveries found ON found.kind = 'device_part' AND device_fk = device_pk
    JOIN lookups model ON model.kind = 'partmodel' AND lookup_pk = partmodel_fk AND type_id = 1
    UNION
    SELECT vendor_fk, device_pk, 'cloud' FROM devices JOIN cloud_instances ON device_fk = device_pk
)
SELECT
    lookup_pk AS vendor_pk,
    name AS vendor_name,
    count(*) FILTER (role = 'hardware') AS hardware_devices,
    count(*) FILTER (role = 'os') AS os_devices,
    count(*) FILTER (role = 'cpu') AS cpu_devices,
    count(*) FILTER (role = 'cloud') AS cloud_devices,
    count(DISTINCT device_pk) AS any_devices
FROM lookups
LEFT JOIN ties ON ties.vendor_fk = lookup_pk
WHERE kind = 'vendor'
GROUP BY lookup_pk, name
