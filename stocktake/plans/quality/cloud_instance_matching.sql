SELECT
    cloudinstance_pk,
    instance_name,
    count(device_pk) AS candidates,
    first(device_pk ORDER BY last_edited DESC NULLS LAST, device_pk) AS proposed_device_pk
FROM (FROM cloud_instances ANTI JOIN devices ON device_pk = device_fk)
LEFT JOIN devices ON lower(trim(name, ' ')) = nullif(lower(trim(instance_name, ' ')), '')
GROUP BY cloudinstance_pk, instance_name
