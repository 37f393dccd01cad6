SELECT mountpoint_pk, device_fk, mountpoint, filesystem, fstype_name, 'WIN' AS mp_type
FROM mountpoints
WHERE mountpoint = label
