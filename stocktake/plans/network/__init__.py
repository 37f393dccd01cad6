"""IP address, subnet and DNS queries."""

from stocktake.plans.network.aliases import dns_alias_resolution
from stocktake.plans.network.conflicts import address_conflicts
from stocktake.plans.network.dns import (
    addresses_without_dns,
    ip_dns_matches,
    stale_dns_records,
)
from stocktake.plans.network.subnets import subnet_utilization

__all__ = [
    "address_conflicts",
    "addresses_without_dns",
    "dns_alias_resolution",
    "ip_dns_matches",
    "stale_dns_records",
    "subnet_utilization",
]
