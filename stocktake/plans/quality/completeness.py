"""Completeness checks for device attributes and discovery scans."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile,
    when,
)

from stocktake.functions.aggregates import or_zero, total
from stocktake.functions.text import is_not_blank
from stocktake.functions.times import timestamp_ntz_literal
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_devices_as_fk, filter_findings
from stocktake.plans.report.counts import with_discovery_counts
from stocktake.sources.inventory import Inventory

# Maps each gap flag to a count column. The flag is set when the count is 0.
_GAP_CHECKS = {
    "no_software": "software_discovered",
    "no_services": "services_discovered",
    "no_mounts": "mounts_discovered",
    "no_addresses": "ip_addresses_discovered",
}
_COMPARED_KINDS = ["software", "service"]


def profile_columns(devices: DataFrame) -> DataFrame:
    """Count null, blank and distinct values of each attribute per device type in a single scan."""

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding 0 normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        value = col(name) + 0.0 if dtype == "double" else col(name)
        return value.cast("string").alias(name)

    attributes = [
        cast_to_string(*column) for column in devices.drop("device_pk", "type").dtypes
    ]

    def count_devices_if(condition: Column) -> Column:
        return total(when(condition, col("holders")))

    return (
        devices.select(col("type").alias("device_type"), *attributes)
        .unpivot("device_type", None, "column_name", "value")
        .groupBy("device_type", "column_name", "value")
        .agg(count("*").alias("holders"))
        .groupBy("device_type", "column_name")
        .agg(
            F.sum("holders").alias("devices"),
            count_devices_if(col("value").isNull()).alias("null_values"),
            count_devices_if(~is_not_blank("value")).alias("blank_values"),
            count_if(is_not_blank("value")).alias("distinct_values"),
            (count_devices_if(is_not_blank("value")) / F.sum("holders")).alias(
                "filled_share"
            ),
        )
    )


def find_discovery_gaps(tables: Inventory, fresh_since: datetime) -> DataFrame:
    """Return in-service devices missing a kind of discovery or not edited since `fresh_since`."""
    active_devices = select_devices_as_fk(
        tables.devices.where("in_service"), "name", "last_edited"
    )
    discovery_counts = with_discovery_counts(
        active_devices, tables.discoveries, tables.mountpoints, tables.ip_addresses
    )
    is_stale = coalesce(
        col("last_edited") < timestamp_ntz_literal(fresh_since), lit(True)
    )
    return discovery_counts.select(
        col("device_fk").alias("device_pk"),
        "name",
        *(
            (col(count_col) == 0).alias(flag_col)
            for flag_col, count_col in _GAP_CHECKS.items()
        ),
        is_stale.alias("stale"),
    ).where(greatest(*_GAP_CHECKS, "stale"))


def find_count_outliers(
    devices: DataFrame,
    discoveries: DataFrame,
    min_peers: int = 10,
    min_score: float = 5.0,
) -> DataFrame:
    """Return devices whose discovery counts are far from the median for their operating system.

    The score is in median absolute deviations (MAD). Both medians are exact and are computed from
    a histogram of the counts, which stays small regardless of the number of devices per OS.
    """
    counts = (
        filter_findings(discoveries, *_COMPARED_KINDS)
        .groupBy(col("device_fk").alias("device_pk"))
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in _COMPARED_KINDS))
    )
    unpivoted_counts = (
        devices.select("device_pk", "os_fk")
        .where(col("os_fk").isNotNull())
        .join(counts, "device_pk", "left")
        .unpivot(["device_pk", "os_fk"], _COMPARED_KINDS, "kind", "findings")
        .withColumn("findings", or_zero("findings"))
    )

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, frequency=col("devices"))

    group_keys = ["os_fk", "kind"]
    deviation = col("findings") - col("peer_median")
    peer_stats = (
        unpivoted_counts.groupBy(*group_keys, "findings")
        .agg(count("*").alias("devices"))
        .withColumn(
            "peer_median",
            weighted_median(col("findings")).over(Window.partitionBy(group_keys)),
        )
        .groupBy(*group_keys, "peer_median")
        .agg(
            F.sum("devices").alias("peers"),
            weighted_median(F.abs(deviation)).alias("peer_spread"),
        )
        .where(col("peers") >= min_peers)
    )
    score = deviation / greatest("peer_spread", lit(1.0))
    return (
        skew_join(unpivoted_counts, peer_stats, group_keys)
        .select(
            "device_pk",
            "kind",
            "findings",
            "peer_median",
            "peer_spread",
            score.alias("score"),
        )
        .where(F.abs("score") >= min_score)
    )


def device_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each device attribute per device type."""
    return profile_columns(Inventory(spark, data_dir).devices)


def discovery_gaps(
    spark: SparkSession, data_dir: str, *, fresh_since: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Return in-service devices that need a rescan because of missing or stale discovery data."""
    return find_discovery_gaps(Inventory(spark, data_dir), fresh_since)


def discovery_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices with unusually high or low discovery counts for their operating system."""
    tables = Inventory(spark, data_dir)
    return find_count_outliers(tables.devices, tables.discoveries)
