SELECT
    cloudinstance_pk, device_fk, account, instance_id, status, notes,
    last_edited, in_service, cpu_speed, bios_release_date
FROM cloud_instances
LEFT JOIN devices ON device_pk = device_fk
