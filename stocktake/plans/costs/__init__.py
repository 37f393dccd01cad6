"""Purchases and their allocation to devices, applications and cost centres."""

from stocktake.plans.costs.allocation import device_cost_allocation
from stocktake.plans.costs.chargeback import application_chargeback
from stocktake.plans.costs.spending import cost_center_spend, purchase_reconciliation

__all__ = [
    "application_chargeback",
    "cost_center_spend",
    "device_cost_allocation",
    "purchase_reconciliation",
]
