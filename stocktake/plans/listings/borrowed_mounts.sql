SELECT mountpoint_pk, mountpoints.device_fk AS owner_fk, link.device_fk
FROM device_resources link
JOIN mountpoints ON mountpoint_pk = resource_fk
WHERE lower(relation) = 'mountpoint' AND link.device_fk <> mountpoints.device_fk
