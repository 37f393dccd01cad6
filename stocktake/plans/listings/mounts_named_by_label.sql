SELECT mountpoint_pk, device_fk, mountpoint, filesystem, fstype_name
FROM mountpoints
WHERE mountpoint LIKE '%' || regexp_replace(label, '[%_!]', '!\0', 'g') || '%' ESCAPE '!'
