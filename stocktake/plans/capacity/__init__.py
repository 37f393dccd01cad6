"""Compute, storage and cloud capacity."""

from stocktake.plans.capacity.cloud import cloud_footprint
from stocktake.plans.capacity.compute import (
    host_overcommit,
    location_capacity_rollup,
    os_support_exposure,
)
from stocktake.plans.capacity.mounts import fullest_mounts, remote_storage_servers

__all__ = [
    "cloud_footprint",
    "fullest_mounts",
    "host_overcommit",
    "location_capacity_rollup",
    "os_support_exposure",
    "remote_storage_servers",
]
