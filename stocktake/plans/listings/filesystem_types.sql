SELECT device_fk, string_agg(DISTINCT fstype_name, ',' ORDER BY fstype_name) AS types
FROM mountpoints
WHERE device_fk IS NOT NULL
GROUP BY device_fk
