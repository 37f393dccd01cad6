SELECT
    device_pk,
    instance.vendor_fk,
    account,
    provider.name AS cloud_service_provider,
    service_name AS cloud_service_name,
    instance_id AS cloud_instance_id,
    instance_name AS cloud_instance_name,
    instance_type AS cloud_instance_type,
    status AS cloud_instance_status,
    location AS cloud_location,
    notes AS cloud_notes
FROM devices
LEFT JOIN cloud_instances instance ON device_fk = device_pk
LEFT JOIN lookups provider ON provider.kind = 'vendor' AND provider.lookup_pk = instance.vendor_fk
