SELECT
    found.device_fk,
    string_agg(DISTINCT model.name, ',' ORDER BY model.name) AS cpu_model,
    string_agg(DISTINCT maker.name, ',' ORDER BY maker.name) AS cpu_manufacturer
FROM discoveries found
JOIN lookups model ON model.lookup_pk = found.partmodel_fk AND model.kind = 'partmodel'
LEFT JOIN lookups maker ON maker.lookup_pk = model.vendor_fk AND maker.kind = 'vendor'
WHERE found.kind = 'device_part' AND found.device_fk IS NOT NULL AND model.type_id = 1
GROUP BY found.device_fk
HAVING count(model.name) > 0 AND count(maker.name) > 0
