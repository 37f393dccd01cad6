SELECT mountpoint_pk, device_fk, mountpoint, filesystem, fstype_name
FROM mountpoints
WHERE filesystem NOT LIKE '\\%'
