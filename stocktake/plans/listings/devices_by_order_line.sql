SELECT purchaselineitem_pk, order_no, device_fk
FROM ${order_lines}
LEFT JOIN device_resources
    ON resource_fk = purchaselineitem_pk
    AND lower(relation) = 'purchaselineitem'
    AND device_fk IS NOT NULL
