SELECT *, lower(trim(name, ' ')) AS title
FROM discoveries
WHERE kind = 'software' AND device_fk IS NOT NULL AND title <> ''
