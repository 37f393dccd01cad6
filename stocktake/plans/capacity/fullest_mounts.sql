SELECT
    calculated_building_fk AS building_fk,
    row_number() OVER (
        PARTITION BY calculated_building_fk
        ORDER BY (capacity - free_capacity) / capacity DESC, capacity DESC, mountpoint_pk
    )::INTEGER AS place,
    mountpoint_pk,
    device_fk,
    mountpoint,
    capacity,
    (capacity - free_capacity) / capacity AS used_share
FROM mountpoints
JOIN devices ON device_pk = device_fk AND in_service
WHERE capacity > 0 AND free_capacity BETWEEN 0 AND capacity
QUALIFY place <= 20
