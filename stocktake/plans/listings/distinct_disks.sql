SELECT device_fk, fstype_name, capacity, free_capacity, mountpoint_pk
FROM mountpoints
WHERE device_fk IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_fk, fstype_name, capacity, free_capacity ORDER BY mountpoint_pk
)
