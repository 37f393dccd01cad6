WITH mentions AS ${dns_mentions},
entries (device_fk, list_name, entry) AS (
    SELECT device_fk, 'network_shares', name FROM discoveries WHERE kind = 'networkshare'
    UNION ALL SELECT device_fk, 'mount_points', filesystem FROM mountpoints
    UNION ALL SELECT device_fk, 'all_listener_device_ips', address FROM mentions
    UNION ALL SELECT device_fk, 'all_labels', label FROM mentions
    UNION ALL SELECT device_fk, 'dns_records', full_name FROM mentions
)
SELECT *, count(*) AS occurrences
FROM entries
WHERE device_fk IS NOT NULL AND entry IS NOT NULL
GROUP BY ALL
