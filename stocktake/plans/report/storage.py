"""Local and remote storage per device, in whole gigabytes.

Sizes are summed in megabytes and rounded once. Sources that store sizes as integers truncate
each mount's size instead; `truncate_each` reproduces their results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline_outer,
    lit,
    struct,
    when,
)

from stocktake.functions import filesystems
from stocktake.functions.aggregates import total
from stocktake.functions.hardware import MB_PER_GB
from stocktake.plans.relations import select_mount_links
from stocktake.sources.inventory import Inventory

WINDOWS, UNIX = "WIN", "NIX"

# Maps each mount style to its (local, remote) predicates.
_MOUNT_RULES = {
    WINDOWS: (filesystems.is_windows_local, filesystems.is_windows_remote),
    UNIX: (filesystems.is_unix_local, filesystems.is_unix_remote),
}

# Maps each metric to the locality flag to filter on and the size column to sum.
_STORAGE_METRICS = {
    "local_size_gb": ("local", "capacity"),
    "local_free_gb": ("local", "free_capacity"),
    "remote_size_gb": ("remote", "capacity"),
    "remote_free_gb": ("remote", "free_capacity"),
}


def _deduplicate_mounts(
    mountpoints: DataFrame, device_resources: DataFrame, styles: Sequence[str]
) -> DataFrame:
    """Deduplicate each device's local and remote mounts, adding a `times` weight column.

    Unix-style mounts with the same filesystem type and sizes are treated as one disk mounted
    repeatedly and count once. Windows-style mounts count once per link.
    """
    is_local, is_remote = (
        greatest(lit(False), *(_MOUNT_RULES[style][index]() for style in styles))
        for index in (0, 1)
    )
    mounts = mountpoints.select(
        "mountpoint_pk",
        "fstype_name",
        "capacity",
        "free_capacity",
        when(filesystems.is_windows_style(), WINDOWS).otherwise(UNIX).alias("mp_type"),
        is_local.alias("local"),
        is_remote.alias("remote"),
    ).where("local OR remote")
    device_mounts = mounts.join(
        select_mount_links(device_resources), "mountpoint_pk"
    ).drop("mountpoint_pk")
    weight = when(col("mp_type") == WINDOWS, count("*")).otherwise(1)
    return device_mounts.groupBy(device_mounts.columns).agg(weight.alias("times"))


def sum_storage(
    mountpoints: DataFrame,
    device_resources: DataFrame,
    truncate_each: bool = False,
    styles: Sequence[str] = (WINDOWS, UNIX),
) -> DataFrame:
    """Sum storage for each device and mount style (`mp_type`) with at least one local mount.

    Both styles are summed in one aggregation, leaving the output partitioned for a join by device.
    """

    def weighted_size(size_col: str) -> Column:
        megabytes = (
            col(size_col) - col(size_col) % MB_PER_GB
            if truncate_each
            else col(size_col)
        )
        return megabytes * col("times")

    def build_metrics_struct(style: str) -> Column:
        matches_style = col("mp_type") == style
        conditions = {
            locality: matches_style & col(locality) for locality in ("local", "remote")
        }
        metrics = (
            filesystems.mb_to_rounded_gb(
                total(when(conditions[locality], col(size_col)))
            ).alias(name)
            for name, (locality, size_col) in _STORAGE_METRICS.items()
        )
        return when(
            bool_or(conditions["local"]), struct(*metrics, lit(style).alias("mp_type"))
        )

    return (
        _deduplicate_mounts(mountpoints, device_resources, styles)
        .withColumns(
            {
                size_col: weighted_size(size_col)
                for size_col in ("capacity", "free_capacity")
            }
        )
        .groupBy("device_fk")
        .agg(array(*map(build_metrics_struct, styles)).alias("figures"))
        .select("device_fk", inline_outer("figures"))
        .where(col("mp_type").isNotNull())
    )


def summarize_storage(storage: DataFrame) -> DataFrame:
    """Return used, total and free local space. Used space is computed from the rounded sizes."""
    return storage.select(
        "device_fk",
        "mp_type",
        (col("local_size_gb") - col("local_free_gb")).alias("used_space"),
        col("local_size_gb").alias("total_space"),
        col("local_free_gb").alias("total_free_space"),
    )


def _load_storage_totals(spark: SparkSession, data_dir: str, *styles: str) -> DataFrame:
    tables = Inventory(spark, data_dir)
    return sum_storage(tables.mountpoints, tables.device_resources, styles=styles)


def windows_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each device's capacity and free space over Windows-style mounts (path equals label)."""
    return _load_storage_totals(spark, data_dir, WINDOWS)


def unix_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each device's capacity and free space over deduplicated Unix-style mounts."""
    return _load_storage_totals(spark, data_dir, UNIX)


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used, total and free local space, with one row per device and mount style."""
    return summarize_storage(_load_storage_totals(spark, data_dir, WINDOWS, UNIX))
