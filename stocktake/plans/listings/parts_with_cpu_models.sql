SELECT device_fk, partmodel_fk, model.name AS cpu_model
FROM discoveries
LEFT JOIN lookups model ON model.kind = 'partmodel' AND lookup_pk = partmodel_fk AND type_id = 1
WHERE discoveries.kind = 'device_part'
