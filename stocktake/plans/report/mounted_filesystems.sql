SELECT device_fk, string_agg(DISTINCT filesystem, ' | ' ORDER BY filesystem) AS mount_points
FROM mountpoints
WHERE device_fk IS NOT NULL
GROUP BY device_fk
