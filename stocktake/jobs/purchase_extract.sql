SELECT * FROM ${purchase_costs}
