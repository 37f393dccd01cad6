SELECT mountpoint_pk, device_fk, split_part(mountpoint, ':', 1) AS drive
FROM mountpoints
WHERE contains(mountpoint, ':')
