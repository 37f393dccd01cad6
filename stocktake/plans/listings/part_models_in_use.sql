SELECT partmodel_fk, count(*) AS findings, model.name AS model
FROM discoveries
JOIN lookups model ON model.kind = 'partmodel' AND lookup_pk = partmodel_fk AND type_id = 1
WHERE discoveries.kind = 'device_part'
GROUP BY partmodel_fk, model.name
