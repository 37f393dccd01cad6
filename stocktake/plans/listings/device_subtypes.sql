SELECT device_pk, coalesce(physicalsubtype, virtualsubtype, type, 'unknown') AS subtype FROM devices
