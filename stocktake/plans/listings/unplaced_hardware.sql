SELECT device_pk, name, hardware_fk
FROM devices
WHERE hardware_fk IS NOT NULL AND calculated_rack_fk IS NULL AND storage_room_fk IS NULL
