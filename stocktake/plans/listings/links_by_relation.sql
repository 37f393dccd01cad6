SELECT lower(relation) AS relation, count(*) AS links FROM device_resources GROUP BY 1
