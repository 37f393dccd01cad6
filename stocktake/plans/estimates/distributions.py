"""Approximate percentiles and frequent items, computed in a single pass with bounded memory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
)

from stocktake.functions.filesystems import fstype, has_valid_sizes, used_fraction
from stocktake.plans.relations import select_titled_findings
from stocktake.sources.inventory import Inventory

PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY per group.
_RANK_ACCURACY = 10_000

# With this many counters, an estimated count is off by at most 0.022 percent of all rows.
_MAX_ITEMS_TRACKED = 10_000

# Pre-merge per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_mount_quantiles(mountpoints: DataFrame) -> DataFrame:
    """Estimate capacity and used-fraction percentiles per filesystem type, without interpolation."""

    def approx_percentiles(value: Column) -> Column:
        return percentile_approx(
            value, [pct / 100 for pct in PERCENTILES], _RANK_ACCURACY
        )

    estimates = arrays_zip(
        lit(list(PERCENTILES)).alias("pct"), "capacity_mb", "used_share"
    )
    return (
        mountpoints.where(has_valid_sizes())
        .groupBy(fstype().alias("fstype"))
        .agg(
            count("*").alias("mounts"),
            approx_percentiles(col("capacity")).alias("capacity_mb"),
            approx_percentiles(used_fraction()).alias("used_share"),
        )
        .select("fstype", "mounts", inline(estimates))
        .select("fstype", "pct", "mounts", "capacity_mb", "used_share")
    )


def estimate_frequent_releases(
    discoveries: DataFrame, min_support: float = 0.0015
) -> DataFrame:
    """Return releases whose estimated fraction of all software findings is at least `min_support`.

    The default includes every release at or above 0.2 percent and none below 0.1 percent.
    """
    max_items = lit(_MAX_ITEMS_TRACKED)
    release = to_json(struct("title", "version"))
    merged = (
        select_titled_findings(discoveries, "software")
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("findings"),
            call_function("approx_top_k_accumulate", release, max_items).alias(
                "sketch"
            ),
        )
        # Group by a constant so that empty input, which has no sketch to combine, yields no rows.
        .groupBy(lit(True).alias("everything"))
        .agg(
            F.sum("findings").alias("total_findings"),
            call_function("approx_top_k_combine", col("sketch"), max_items).alias(
                "sketch"
            ),
        )
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return (
        merged.select(inline(top_items), "total_findings")
        .where(col("count") >= col("total_findings") * min_support)
        .withColumn("release", from_json("item", "title string, version string"))
        .select("release.*", col("count").alias("approx_findings"), "total_findings")
    )


def approx_mount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of mount size and usage per filesystem type."""
    return estimate_mount_quantiles(Inventory(spark, data_dir).mountpoints)


def approx_frequent_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent software releases with their approximate finding counts."""
    return estimate_frequent_releases(Inventory(spark, data_dir).discoveries)
