WITH shares AS (
    SELECT
        device_fk,
        cc_code,
        sign(line.cost) AS direction,
        (abs(line.cost)::DECIMAL(28, 2) * 100)::BIGINT AS cents,
        count(*) OVER (PARTITION BY resource_fk) AS sharers,
        row_number() OVER (PARTITION BY resource_fk ORDER BY device_fk) AS place
    FROM (
        SELECT DISTINCT device_fk, resource_fk
        FROM device_resources
        WHERE lower(relation) = 'purchaselineitem' AND device_fk IS NOT NULL
    )
    JOIN purchase_lines line ON purchaselineitem_pk = resource_fk AND line.cost IS NOT NULL
    LEFT JOIN purchases ON purchase_pk = purchase_fk
)
SELECT
    device_fk,
    cc_code,
    count(*) AS line_items,
    (sum(direction * ((cents + sharers - place) // sharers))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)
        AS allocated_cost
FROM shares
GROUP BY device_fk, cc_code
