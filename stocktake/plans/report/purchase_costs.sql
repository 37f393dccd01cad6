SELECT
    device_pk,
    purchaselineitem_pk,
    po_date,
    purchases.cost AS po_cost,
    purchase_lines.cost AS line_item_cost,
    order_no AS order_number,
    cc_code AS cost_center,
    cc_description AS cost_center_description
FROM devices
LEFT JOIN device_resources ON device_fk = device_pk AND lower(relation) = 'purchaselineitem'
LEFT JOIN purchase_lines ON purchaselineitem_pk = resource_fk
LEFT JOIN purchases ON purchase_pk = purchase_fk
