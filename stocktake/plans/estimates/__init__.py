"""Sketch-based approximations of queries whose exact versions would shuffle every finding."""

from stocktake.plans.estimates.distributions import (
    approx_frequent_releases,
    approx_mount_quantiles,
)
from stocktake.plans.estimates.reach import approx_active_devices, approx_software_reach

__all__ = [
    "approx_active_devices",
    "approx_frequent_releases",
    "approx_mount_quantiles",
    "approx_software_reach",
]
