SELECT
    instance.vendor_fk,
    account,
    location,
    provider.name AS provider,
    count(*) AS instances,
    count(*) FILTER (lower(status) = 'running') AS running,
    count(*) FILTER (lower(status) = 'stopped') AS stopped,
    count(*) FILTER (lower(status) = 'terminated') AS terminated,
    instances - running - stopped - terminated AS other_status,
    count(DISTINCT device_pk) AS devices
FROM cloud_instances instance
LEFT JOIN lookups provider ON provider.kind = 'vendor' AND provider.lookup_pk = instance.vendor_fk
LEFT JOIN devices ON device_pk = device_fk
WHERE NOT EXISTS (
    FROM cloud_instances later
    WHERE later.instance_id = instance.instance_id
        AND later.cloudinstance_pk > instance.cloudinstance_pk
)
GROUP BY instance.vendor_fk, account, location, provider.name
