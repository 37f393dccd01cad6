SELECT device_fk, string_agg(name, ' | ' ORDER BY name) AS network_shares
FROM discoveries
WHERE kind = 'networkshare' AND device_fk IS NOT NULL
GROUP BY device_fk
