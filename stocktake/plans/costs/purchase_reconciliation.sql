WITH lines AS (
    SELECT
        *,
        EXISTS (
            FROM device_resources
            JOIN devices ON device_pk = device_fk
            WHERE resource_fk = purchaselineitem_pk AND lower(relation) = 'purchaselineitem'
        ) AS assigned
    FROM purchase_lines
)
SELECT
    purchase_pk,
    order_no,
    purchases.cost AS po_cost,
    count(purchaselineitem_pk) AS line_items,
    coalesce(sum(lines.cost), 0)::DECIMAL(28, 2) AS line_total,
    coalesce(sum(lines.cost) FILTER (NOT assigned), 0)::DECIMAL(28, 2) AS unassigned_cost,
    (po_cost - line_total)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN line_items = 0 THEN 'no_lines'
        WHEN po_cost IS NULL OR bool_or(lines.cost IS NULL) THEN 'incomplete'
        WHEN difference = 0 THEN 'balanced'
        ELSE 'mismatch'
    END AS status
FROM purchases
LEFT JOIN lines ON purchase_fk = purchase_pk
GROUP BY purchase_pk, order_no, purchases.cost
