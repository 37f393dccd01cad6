SELECT
    cloudinstance_pk,
    account,
    CASE lower(status)
        WHEN 'running' THEN 'compute and storage'
        WHEN 'stopped' THEN 'storage'
        WHEN 'terminated' THEN 'nothing'
        ELSE 'unknown'
    END AS charged_for
FROM cloud_instances
