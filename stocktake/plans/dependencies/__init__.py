"""Device dependencies on hosts, buildings, shared volumes and vendors."""

from stocktake.plans.dependencies.hosting import (
    building_outage_impact,
    host_chain_roots,
)
from stocktake.plans.dependencies.shared_storage import shared_storage_groups
from stocktake.plans.dependencies.vendors import vendor_exposure

__all__ = [
    "building_outage_impact",
    "host_chain_roots",
    "shared_storage_groups",
    "vendor_exposure",
]
