SELECT mountpoints.* EXCLUDE (device_fk), link.device_fk
FROM device_resources link
JOIN mountpoints ON mountpoint_pk = resource_fk
WHERE lower(relation) = 'mountpoint' AND link.device_fk IS NOT NULL
