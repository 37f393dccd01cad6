SELECT device_pk, os_name, os_version, eos
FROM devices
LEFT JOIN lookups ON kind = 'oseoleos' AND lookups.os_fk = devices.os_fk AND version = os_version
