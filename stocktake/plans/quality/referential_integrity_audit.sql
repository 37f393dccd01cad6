WITH checks (source_column, target_table, target_kind) AS (
    VALUES
        ('devices.host_device_fk', 'devices', ''),
        ('devices.os_fk', 'lookups', 'os'),
        ('devices.hardware_fk', 'lookups', 'hardware'),
        ('devices.storage_room_fk', 'lookups', 'room'),
        ('devices.calculated_room_fk', 'lookups', 'room'),
        ('devices.calculated_rack_fk', 'lookups', 'rack'),
        ('devices.calculated_building_fk', 'lookups', 'building'),
        ('discoveries.device_fk', 'devices', ''),
        ('discoveries.partmodel_fk', 'lookups', 'partmodel'),
        ('mountpoints.device_fk', 'devices', ''),
        ('device_resources.device_fk', 'devices', ''),
        ('ip_addresses.device_fk', 'devices', ''),
        ('cloud_instances.device_fk', 'devices', ''),
        ('purchase_lines.purchase_fk', 'purchases', ''),
        ('dns_records.dnszone_fk', 'lookups', 'dnszone')
),
uses (used_in, key) AS (
    SELECT 'devices.' || name, key
    FROM (SELECT COLUMNS('_fk') FROM devices) UNPIVOT INCLUDE NULLS (key FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'discoveries.device_fk', device_fk FROM discoveries
    UNION ALL SELECT 'discoveries.partmodel_fk', partmodel_fk FROM discoveries
    UNION ALL SELECT 'mountpoints.device_fk', device_fk FROM mountpoints
    UNION ALL SELECT 'device_resources.device_fk', device_fk FROM device_resources
    UNION ALL SELECT 'ip_addresses.device_fk', device_fk FROM ip_addresses
    UNION ALL SELECT 'cloud_instances.device_fk', device_fk FROM cloud_instances
    UNION ALL SELECT 'purchase_lines.purchase_fk', purchase_fk FROM purchase_lines
    UNION ALL SELECT 'dns_records.dnszone_fk', dnszone_fk FROM dns_records
),
targets (found_in, found_kind, found) AS (
    SELECT 'devices', '', device_pk FROM devices
    UNION ALL SELECT 'purchases', '', purchase_pk FROM purchases
    UNION ALL SELECT 'lookups', kind, lookup_pk FROM lookups
)
SELECT
    source_column,
    count(used_in) AS row_count,
    count(used_in) - count(key) AS null_rows,
    count(key) - count(found) AS dangling_rows,
    count(DISTINCT key) - count(DISTINCT found) AS dangling_keys
FROM checks
LEFT JOIN uses ON used_in = source_column
LEFT JOIN targets ON found_in = target_table AND found_kind = target_kind AND found = key
GROUP BY source_column
