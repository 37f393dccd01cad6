"""The all-devices report and its component queries."""

from stocktake.plans.report.all_devices import device_report
from stocktake.plans.report.attributes import (
    compute_profile,
    hardware_location,
    os_lifecycle,
)
from stocktake.plans.report.counts import discovery_counts
from stocktake.plans.report.lists import (
    cpu_parts,
    device_list_entries,
    ip_dns_summary,
    mounted_filesystems,
    network_shares,
)
from stocktake.plans.report.procurement import device_cloud_instances, purchase_costs
from stocktake.plans.report.storage import (
    storage_summary,
    unix_storage,
    windows_storage,
)
from stocktake.plans.report.summary import device_summary

__all__ = [
    "compute_profile",
    "cpu_parts",
    "device_cloud_instances",
    "device_list_entries",
    "device_report",
    "device_summary",
    "discovery_counts",
    "hardware_location",
    "ip_dns_summary",
    "mounted_filesystems",
    "network_shares",
    "os_lifecycle",
    "purchase_costs",
    "storage_summary",
    "unix_storage",
    "windows_storage",
]
