SELECT purchaselineitem_pk, purchase_lines.cost, order_no, po_date
FROM purchase_lines
LEFT JOIN purchases ON purchase_pk = purchase_fk
