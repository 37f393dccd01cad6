"""Per-device counts of findings, mounts and IP addresses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from stocktake.functions.aggregates import or_zero
from stocktake.functions.filesystems import is_local_disk
from stocktake.plans.relations import select_devices_as_fk
from stocktake.sources.inventory import Inventory

# Maps each finding kind to its count column.
FINDING_COUNTS = {
    "software": "software_discovered",
    "service": "services_discovered",
    "appcomp": "application_components_discovered",
    "networkshare": "shares_discovered",
    "device_part": "parts_discovered",
}

COUNT_COLUMNS = (
    "software_discovered",
    "services_discovered",
    "application_components_discovered",
    "local_disk_count",
    "mounts_discovered",
    "ip_addresses_discovered",
    "parts_discovered",
)


def finding_count_aggs() -> Iterable[Column]:
    """Return one conditional count per finding kind, so all are computed in a single pass."""
    return [
        count_if(col("kind") == kind).alias(name)
        for kind, name in FINDING_COUNTS.items()
    ]


def count_findings(discoveries: DataFrame) -> DataFrame:
    """Compute the `FINDING_COUNTS` columns for each `device_fk` that has findings."""
    return discoveries.groupBy("device_fk").agg(*finding_count_aggs())


def count_mounts(mountpoints: DataFrame) -> DataFrame:
    """Count local disks and total mounts for each `device_fk` that has mounts."""
    return mountpoints.groupBy("device_fk").agg(
        count_if(is_local_disk()).alias("local_disk_count"),
        count("*").alias("mounts_discovered"),
    )


def join_counts(
    df: DataFrame,
    finding_counts: DataFrame,
    mount_counts: DataFrame,
    ip_addresses: DataFrame,
) -> DataFrame:
    """Like `with_discovery_counts`, but reuse `count_findings` and `count_mounts` results."""
    ip_counts = ip_addresses.groupBy("device_fk").agg(
        count("*").alias("ip_addresses_discovered")
    )
    for counts in (finding_counts, mount_counts, ip_counts):
        df = df.join(counts, "device_fk", "left")
    return df.withColumns({name: or_zero(name) for name in COUNT_COLUMNS})


def with_discovery_counts(
    df: DataFrame,
    discoveries: DataFrame,
    mountpoints: DataFrame,
    ip_addresses: DataFrame,
) -> DataFrame:
    """Add `COUNT_COLUMNS` to rows keyed by `device_fk`. Counts include duplicates and default to 0.

    Each table is aggregated to one row per device before the join, so even a heavily skewed
    device shuffles only one row per task.
    """
    return join_counts(
        df, count_findings(discoveries), count_mounts(mountpoints), ip_addresses
    )


def count_by_device(
    devices: DataFrame,
    discoveries: DataFrame,
    mountpoints: DataFrame,
    ip_addresses: DataFrame,
) -> DataFrame:
    """Return the device key and `COUNT_COLUMNS` for each device."""
    counts_df = with_discovery_counts(
        select_devices_as_fk(devices), discoveries, mountpoints, ip_addresses
    )
    return counts_df.select(col("device_fk").alias("device_pk"), *COUNT_COLUMNS)


def discovery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's software, services, components, local disks, mounts, IPs and parts."""
    tables = Inventory(spark, data_dir)
    return count_by_device(
        tables.devices, tables.discoveries, tables.mountpoints, tables.ip_addresses
    )
