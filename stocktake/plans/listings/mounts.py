"""Common listing queries for mounted filesystems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, instr, left, lit, when

from stocktake.functions import filesystems
from stocktake.operators.joins import skew_join
from stocktake.operators.lists import concat_distinct
from stocktake.plans.relations import select_mount_links, filter_has_device
from stocktake.plans.report.storage import WINDOWS
from stocktake.sources.inventory import Inventory
from stocktake.sources.views import read_view


def _filter_mounts(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    mounts = Inventory(spark, data_dir).mountpoints.where(condition)
    return mounts.select(
        "mountpoint_pk", "device_fk", "mountpoint", "filesystem", "fstype_name"
    )


def windows_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Windows-style mounts, classified and tagged as in the report's storage metrics."""
    mounts = _filter_mounts(spark, data_dir, filesystems.is_windows_style())
    return mounts.withColumn("mp_type", lit(WINDOWS))


def network_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mounts with a network filesystem type."""
    return _filter_mounts(
        spark, data_dir, filesystems.fstype().isin(filesystems.REMOTE_TYPES)
    )


def unlisted_type_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mounts whose filesystem type is non-null and not a known local or remote type."""
    known_types = filesystems.LOCAL_TYPES + filesystems.REMOTE_TYPES
    return _filter_mounts(spark, data_dir, ~filesystems.fstype().isin(known_types))


def non_unc_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mounts whose filesystem is non-null and not a Windows UNC path."""
    return _filter_mounts(
        spark, data_dir, ~col("filesystem").startswith(filesystems.UNC_PREFIX)
    )


def mounts_named_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mounts whose path contains their label and would be misleading after relabelling."""
    return _filter_mounts(spark, data_dir, col("mountpoint").contains(col("label")))


def linked_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mount columns, with one row per mount-to-device link."""
    tables = Inventory(spark, data_dir)
    mounts = read_view(tables, "view_mountpoint_v2").alias("mount")
    linked = mounts.join(select_mount_links(tables.device_resources), "mountpoint_pk")
    return linked.select("mount.*", "device_fk")


def borrowed_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List links from a device to a mount owned by another device."""
    tables = Inventory(spark, data_dir)
    mount_owners = tables.mountpoints.select(
        "mountpoint_pk", col("device_fk").alias("owner_fk")
    )
    linked = mount_owners.join(
        select_mount_links(tables.device_resources), "mountpoint_pk"
    )
    return linked.where(col("device_fk") != col("owner_fk"))


def distinct_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mounts by device, type, capacity and free space, keeping the smallest key."""
    mounts = filter_has_device(Inventory(spark, data_dir).mountpoints)
    disks = mounts.groupBy("device_fk", "fstype_name", "capacity", "free_capacity")
    return disks.agg(F.min("mountpoint_pk").alias("mountpoint_pk"))


def drive_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prefix before the first colon from each mount path that contains one."""
    colon_pos = instr("mountpoint", ":")
    drives = Inventory(spark, data_dir).mountpoints.where(colon_pos > 0)
    drive = left("mountpoint", colon_pos - 1).alias("drive")
    return drives.select("mountpoint_pk", "device_fk", drive)


def mount_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mount's size and free space, rounded to whole gigabytes."""
    return Inventory(spark, data_dir).mountpoints.select(
        "mountpoint_pk",
        filesystems.mb_to_rounded_gb(col("capacity")).alias("size_gb"),
        filesystems.mb_to_rounded_gb(col("free_capacity")).alias("free_gb"),
    )


def mount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mount's used space in megabytes and as a percentage (null if capacity is 0)."""
    return Inventory(spark, data_dir).mountpoints.select(
        "mountpoint_pk",
        (col("capacity") - col("free_capacity")).alias("used_mb"),
        (filesystems.used_fraction() * 100).alias("used_percent"),
    )


def mount_fill_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mount as ``critical`` (at least 95 percent used), ``ok`` or ``unknown``."""
    usage = when(filesystems.has_valid_sizes(), filesystems.used_fraction())
    state = (
        when(usage >= 0.95, "critical").when(usage < 0.95, "ok").otherwise("unknown")
    )
    return Inventory(spark, data_dir).mountpoints.select(
        "mountpoint_pk", state.alias("state")
    )


def capacity_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mounted capacity and free space per device in megabytes; null if no mount has a size."""
    mounts = filter_has_device(Inventory(spark, data_dir).mountpoints)
    return mounts.groupBy("device_fk").agg(
        F.sum("capacity").alias("capacity_mb"), F.sum("free_capacity").alias("free_mb")
    )


def mount_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mount's share of its device's total capacity, for positive capacities only."""
    sized_mounts = Inventory(spark, data_dir).mountpoints.where(col("capacity") > 0)
    totals = sized_mounts.groupBy("device_fk").agg(F.sum("capacity").alias("total"))
    share = (col("capacity") / col("total")).alias("share")
    return skew_join(sized_mounts, totals, "device_fk").select(
        "mountpoint_pk", "device_fk", share
    )


def devices_by_mount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by their number of mounts."""
    mounts = filter_has_device(Inventory(spark, data_dir).mountpoints)
    mount_counts = mounts.groupBy("device_fk").agg(count("*").alias("mounts"))
    return mount_counts.groupBy("mounts").agg(count("*").alias("devices"))


def filesystem_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's distinct filesystem types as a sorted, comma-separated string."""
    mounts = filter_has_device(Inventory(spark, data_dir).mountpoints)
    return mounts.groupBy("device_fk").agg(
        concat_distinct("fstype_name", ",").alias("types")
    )
