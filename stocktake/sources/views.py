"""The 24 named, versioned views used by saved queries, defined over the inventory tables."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from stocktake.sources.inventory import Inventory
from stocktake.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class View:
    """A view of `table` filtered by `holds`; `columns` maps view columns to source columns."""

    table: str
    holds: Callable[[], Column]
    columns: Mapping[str, str]


def _make_view(
    table: str, predicate: Callable[[], Column], *columns: str, **aliases: str
) -> View:
    return View(table, predicate, {**aliases, **{name: name for name in columns}})


def _table_view(table: str, *columns: str) -> View:
    return _make_view(
        table, lambda: lit(True), *(columns or TABLE_SCHEMAS[table].names)
    )


def _findings_view(kind: str, *columns: str) -> View:
    output_cols = ("device_fk", *columns, "seen_at", "received_at")
    return _make_view("discoveries", lambda: col("kind") == kind, *output_cols)


def _lookup_view(kind: str, *columns: str, **aliases: str) -> View:
    key_alias = {f"{kind}_pk": "lookup_pk"}
    return _make_view(
        "lookups", lambda: col("kind") == kind, *columns, **key_alias, **aliases
    )


def _is_purchase_link() -> Column:
    return lower("relation").eqNullSafe("purchaselineitem")


VIEWS = {
    "view_device_v2": _table_view("devices"),
    "view_softwaredetails_v1": _findings_view("software", "name", "version"),
    "view_serviceinstance_v2": _findings_view("service", "name"),
    "view_appcomp_v1": _findings_view("appcomp", "name"),
    "view_networkshare_v1": _findings_view("networkshare", "name"),
    "view_part_v1": _findings_view("device_part", "partmodel_fk"),
    "view_mountpoint_v1": _table_view("mountpoints"),
    "view_mountpoint_v2": _table_view(
        "mountpoints",
        *(name for name in TABLE_SCHEMAS["mountpoints"].names if name != "device_fk"),
    ),
    "view_deviceresource_v1": _make_view(
        "device_resources",
        lambda: ~_is_purchase_link(),
        "device_fk",
        "resource_fk",
        "relation",
    ),
    "view_purchaselineitems_to_devices_v1": _make_view(
        "device_resources",
        _is_purchase_link,
        "device_fk",
        purchaselineitem_fk="resource_fk",
    ),
    "view_ipaddress_v1": _table_view("ip_addresses"),
    "view_dnsrecords_v1": _table_view("dns_records"),
    "view_cloudinstance_v1": _table_view("cloud_instances"),
    "view_purchase_v1": _table_view("purchases"),
    "view_purchaselineitem_v1": _table_view("purchase_lines"),
    "view_vendor_v1": _lookup_view("vendor", "name"),
    "view_os_v1": _lookup_view("os", "name", "vendor_fk", "category_name"),
    "view_oseoleos_v1": _lookup_view("oseoleos", "os_fk", "version", "eol", "eos"),
    "view_hardware_v2": _lookup_view("hardware", "name", "vendor_fk", "size"),
    "view_partmodel_v1": _lookup_view("partmodel", "name", "type_id", "vendor_fk"),
    "view_building_v1": _lookup_view("building", "name"),
    "view_room_v1": _lookup_view("room", "name"),
    "view_rack_v1": _lookup_view("rack", "name", row="rack_row"),
    "view_dnszone_v1": _lookup_view("dnszone", "name"),
}

VIEW_TABLES = tuple(dict.fromkeys(view.table for view in VIEWS.values()))


def read_view(inventory: Inventory, name: str) -> DataFrame:
    """Return the named view as a DataFrame."""
    view = VIEWS[name]
    exprs = [f"`{source}` AS `{alias}`" for alias, source in view.columns.items()]
    return getattr(inventory, view.table).where(view.holds()).selectExpr(exprs)


def register_views(inventory: Inventory, names: Collection[str] = VIEWS.keys()) -> None:
    """Validate the source tables, then register the named views or tables as temporary views."""
    inventory.check(
        sorted({VIEWS[name].table if name in VIEWS else name for name in names})
    )
    for name in names:
        df = read_view(inventory, name) if name in VIEWS else getattr(inventory, name)
        df.createOrReplaceTempView(name)
