"""Shared filters, projections and lookup joins on the inventory tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from stocktake.functions.text import normalize_text, is_not_blank

# Part type ID for CPUs.
CPU_PART_TYPE = 1


def select_lookup(lookups: DataFrame, kind: str, key: str, **columns: str) -> DataFrame:
    """Select lookups of one kind, with `lookup_pk` aliased to `key` and `columns` as alias=source."""
    select_exprs = (
        f"{source} AS {alias}"
        for alias, source in {key: "lookup_pk", **columns}.items()
    )
    return lookups.where(col("kind") == kind).selectExpr(*select_exprs)


def look_up(
    rows: DataFrame, lookups: DataFrame, kind: str, key: str, **columns: str
) -> DataFrame:
    """Left join lookup `columns` to `rows` on `key`. A null or dangling key yields nulls.

    There is no broadcast hint: Spark broadcasts the lookups if their files are small enough, and
    otherwise shuffles them and splits any skewed partitions.
    """
    return rows.join(select_lookup(lookups, kind, key, **columns), key, "left")


def select_os_lifecycles(lookups: DataFrame) -> DataFrame:
    """Select end-of-life and end-of-support dates; (`os_fk`, `os_version`) may not be unique."""
    return lookups.where(col("kind") == "oseoleos").select(
        "os_fk", col("version").alias("os_version"), "eol", "eos"
    )


def select_devices_as_fk(devices: DataFrame, *columns: Column | str) -> DataFrame:
    """Select device `columns`, with `device_pk` aliased to `device_fk` for joins to child tables."""
    return devices.select(col("device_pk").alias("device_fk"), *columns)


def filter_has_device(rows: DataFrame) -> DataFrame:
    """Return rows with a non-null `device_fk`, whether or not that device exists."""
    return rows.where(col("device_fk").isNotNull())


def filter_findings(discoveries: DataFrame, *kinds: str) -> DataFrame:
    """Return discoveries of the given kinds."""
    return discoveries.where(col("kind").isin(*kinds))


def select_titled_findings(discoveries: DataFrame, *kinds: str) -> DataFrame:
    """Return named discoveries of the given kinds, with the trimmed, lowercased name as `title`."""
    named_findings = filter_findings(discoveries, *kinds).where(is_not_blank("name"))
    return named_findings.withColumn("title", normalize_text("name"))


def select_processors(discoveries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the CPUs discovered on devices, with their `model` name and `vendor_fk`."""
    cpu_lookups = lookups.where(col("type_id") == CPU_PART_TYPE)
    models = select_lookup(
        cpu_lookups, "partmodel", "partmodel_fk", model="name", vendor_fk="vendor_fk"
    )
    parts = filter_has_device(filter_findings(discoveries, "device_part"))
    return parts.join(models, "partmodel_fk").select("device_fk", "model", "vendor_fk")


def _links(device_resources: DataFrame, relation: str, key: str) -> DataFrame:
    links = filter_has_device(device_resources).where(lower("relation") == relation)
    return links.select("device_fk", col("resource_fk").alias(key))


def select_mount_links(device_resources: DataFrame) -> DataFrame:
    """Return (`device_fk`, `mountpoint_pk`) pairs, including duplicates."""
    return _links(device_resources, "mountpoint", "mountpoint_pk")


def select_purchase_links(device_resources: DataFrame) -> DataFrame:
    """Return (`device_fk`, `purchaselineitem_pk`) pairs, including duplicates."""
    return _links(device_resources, "purchaselineitem", "purchaselineitem_pk")
