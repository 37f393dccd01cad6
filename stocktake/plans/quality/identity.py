"""Entity resolution for devices and cloud instances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stocktake.functions.aggregates import latest_device_pk, or_zero
from stocktake.functions.text import normalize_text, is_not_blank
from stocktake.operators.components import find_components_by_tags, with_component
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_devices_as_fk
from stocktake.sources.inventory import Inventory

# Placeholder serial and asset numbers (trimmed and lowercased) to exclude from matching.
PLACEHOLDERS = ("", "n/a", "unknown")


def cluster_identities(devices: DataFrame) -> DataFrame:
    """Cluster devices by shared serial or asset numbers and map each to its surviving record."""
    identifiers = (
        devices.unpivot("device_pk", ["serial_no", "asset_no"], "scheme", "number")
        .withColumn("number", normalize_text("number"))
        .where(~col("number").isin(*PLACEHOLDERS))
    )
    components = find_components_by_tags(identifiers, "device_pk", ["scheme", "number"])
    members = with_component(
        devices.select("device_pk", "last_edited"), components, "device_pk"
    )
    clusters = members.groupBy("component").agg(
        latest_device_pk().alias("survivor_pk"), count("*").alias("cluster_size")
    )
    is_duplicate = (col("device_pk") != col("survivor_pk")).alias("is_duplicate")
    return skew_join(members, clusters, "component").select(
        "device_pk", "survivor_pk", "cluster_size", is_duplicate
    )


def match_cloud_instances(cloud_instances: DataFrame, devices: DataFrame) -> DataFrame:
    """Match each orphaned cloud instance to the last edited device with the same normalized name."""
    candidates = (
        devices.where(is_not_blank("name"))
        .groupBy(normalize_text("name").alias("folded_name"))
        .agg(
            count("*").alias("candidates"),
            latest_device_pk().alias("proposed_device_pk"),
        )
    )
    orphans = cloud_instances.join(
        select_devices_as_fk(devices), "device_fk", "left_anti"
    )
    normalized_orphans = orphans.withColumn(
        "folded_name", normalize_text("instance_name")
    )
    return skew_join(normalized_orphans, candidates, "folded_name", "left").select(
        "cloudinstance_pk",
        "instance_name",
        or_zero("candidates").alias("candidates"),
        "proposed_device_pk",
    )


def device_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate device records and the surviving record for each cluster."""
    return cluster_identities(Inventory(spark, data_dir).devices)


def cloud_instance_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a device for each cloud instance the report omits because it has no known device."""
    tables = Inventory(spark, data_dir)
    return match_cloud_instances(tables.cloud_instances, tables.devices)
