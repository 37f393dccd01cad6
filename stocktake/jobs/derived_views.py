"""Derived views available to saved SQL queries: the report, its 13 sections, and DNS matches.

Their logic is error-prone to reimplement in SQL, and a naive DNS match requires a cross join of
addresses and records.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from stocktake.plans.network.dns import match_addresses
from stocktake.plans.report import attributes, counts, lists, procurement, storage
from stocktake.plans.report.all_devices import build_report
from stocktake.sources.inventory import Inventory
from stocktake.sources.views import VIEW_TABLES


class DerivedView(NamedTuple):
    """A view's builder function and the names of its input tables."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]


def build_derived_views(
    inventory: Inventory, truncate_each: bool = False
) -> dict[str, DerivedView]:
    """Return view definitions keyed by the equivalent query's name, without reading any data."""

    def view(build: Callable[..., DataFrame], *tables: str) -> DerivedView:
        return DerivedView(build, tables)

    def make_storage_builder(*styles: str) -> Callable[..., DataFrame]:
        return lambda mounts, links: storage.sum_storage(
            mounts, links, truncate_each, styles
        )

    def build_storage_summary(mounts: DataFrame, links: DataFrame) -> DataFrame:
        return storage.summarize_storage(
            storage.sum_storage(mounts, links, truncate_each)
        )

    storage_tables = ("mountpoints", "device_resources")
    count_tables = ("discoveries", "mountpoints", "ip_addresses")
    purchase_tables = ("device_resources", "purchase_lines", "purchases")
    return {
        "discovery_counts": view(counts.count_by_device, "devices", *count_tables),
        "network_shares": view(lists.list_network_shares, "discoveries"),
        "windows_storage": view(make_storage_builder(storage.WINDOWS), *storage_tables),
        "unix_storage": view(make_storage_builder(storage.UNIX), *storage_tables),
        "storage_summary": view(build_storage_summary, *storage_tables),
        "mounted_filesystems": view(lists.list_filesystems, "mountpoints"),
        "ip_dns_summary": view(
            lists.list_dns_names, "ip_addresses", "dns_records", "lookups"
        ),
        "cpu_parts": view(lists.list_cpus, "discoveries", "lookups"),
        "compute_profile": view(attributes.describe_compute, "devices"),
        "os_lifecycle": view(attributes.describe_systems, "devices", "lookups"),
        "hardware_location": view(attributes.describe_hardware, "devices", "lookups"),
        "device_cloud_instances": view(
            procurement.instances_by_device, "devices", "cloud_instances", "lookups"
        ),
        "purchase_costs": view(
            procurement.purchases_by_device, "devices", *purchase_tables
        ),
        "device_report": view(
            lambda *_: build_report(inventory, truncate_each), *VIEW_TABLES
        ),
        "ip_dns_matches": view(match_addresses, "ip_addresses", "dns_records"),
    }
