SELECT device_pk AS device_fk, 'serial' AS scheme, serial_no AS identifier
FROM devices
WHERE serial_no IS NOT NULL
UNION ALL
SELECT device_fk, 'instance', instance_id
FROM cloud_instances
WHERE device_fk IS NOT NULL AND instance_id IS NOT NULL
