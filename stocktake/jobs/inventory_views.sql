SELECT 'view_device_v2' AS view_name, count(*) AS row_count FROM devices
UNION ALL SELECT 'view_mountpoint_v1', count(*) FROM mountpoints
UNION ALL SELECT 'view_mountpoint_v2', count(*) FROM mountpoints
UNION ALL SELECT 'view_ipaddress_v1', count(*) FROM ip_addresses
UNION ALL SELECT 'view_dnsrecords_v1', count(*) FROM dns_records
UNION ALL SELECT 'view_cloudinstance_v1', count(*) FROM cloud_instances
UNION ALL SELECT 'view_purchase_v1', count(*) FROM purchases
UNION ALL SELECT 'view_purchaselineitem_v1', count(*) FROM purchase_lines
UNION ALL SELECT 'view_softwaredetails_v1', count(*) FROM discoveries WHERE kind = 'software'
UNION ALL SELECT 'view_serviceinstance_v2', count(*) FROM discoveries WHERE kind = 'service'
UNION ALL SELECT 'view_appcomp_v1', count(*) FROM discoveries WHERE kind = 'appcomp'
UNION ALL SELECT 'view_networkshare_v1', count(*) FROM discoveries WHERE kind = 'networkshare'
UNION ALL SELECT 'view_part_v1', count(*) FROM discoveries WHERE kind = 'device_part'
UNION ALL SELECT 'view_purchaselineitems_to_devices_v1', count(*) FROM device_resources
    WHERE lower(relation) = 'purchaselineitem'
UNION ALL SELECT 'view_deviceresource_v1', count(*) FROM device_resources
    WHERE lower(relation) IS DISTINCT FROM 'purchaselineitem'
UNION ALL SELECT 'view_hardware_v2', count(*) FROM lookups WHERE kind = 'hardware'
UNION ALL SELECT 'view_' || kind || '_v1', count(lookup_pk)
    FROM unnest(['vendor', 'os', 'oseoleos', 'partmodel', 'building', 'room', 'rack', 'dnszone'])
        kinds (kind)
    LEFT JOIN lookups USING (kind)
    GROUP BY kind
