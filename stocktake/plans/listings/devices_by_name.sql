SELECT name, device_pk, type FROM devices ORDER BY name NULLS LAST, device_pk
