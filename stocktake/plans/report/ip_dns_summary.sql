SELECT
    device_fk,
    string_agg(address, ' | ' ORDER BY address, full_name, label) AS all_listener_device_ips,
    string_agg(label, ' | ' ORDER BY address, full_name, label) AS all_labels,
    string_agg(full_name, ' | ' ORDER BY address, full_name, label) AS dns_records
FROM ${dns_mentions}
GROUP BY device_fk
