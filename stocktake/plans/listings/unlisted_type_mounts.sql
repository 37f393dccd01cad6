SELECT mountpoint_pk, device_fk, mountpoint, filesystem, fstype_name
FROM ${classified_mounts}
WHERE NOT remote_type AND NOT local_type
