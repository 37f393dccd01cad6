SELECT device_fk, string_agg(label, ' | ' ORDER BY label) AS labels
FROM ip_addresses
WHERE device_fk IS NOT NULL
GROUP BY device_fk
