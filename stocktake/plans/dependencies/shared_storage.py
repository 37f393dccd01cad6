"""Groups of devices that are connected by shared volumes and must be migrated together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stocktake.functions.aggregates import total
from stocktake.operators.components import find_components_by_tags, with_component
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_mount_links
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize


def group_by_shared_storage(
    device_resources: DataFrame, mountpoints: DataFrame
) -> DataFrame:
    """Return each linked device with its group's smallest key, size, mount count and capacity."""
    capacities = mountpoints.select("mountpoint_pk", "capacity")
    links = materialize(
        select_mount_links(device_resources).join(capacities, "mountpoint_pk")
    )
    components = find_components_by_tags(links, "device_fk", ["mountpoint_pk"])

    # Attribute each mount only to its smallest device key, so it is counted once per group.
    mount_totals = (
        links.groupBy("mountpoint_pk", "capacity")
        .agg(F.min("device_fk").alias("device_fk"))
        .groupBy("device_fk")
        .agg(count("*").alias("mounts"), F.sum("capacity").alias("capacity"))
    )
    members = (
        links.select("device_fk").distinct().join(mount_totals, "device_fk", "left")
    )
    members = materialize(with_component(members, components, "device_fk"))
    group_totals = members.groupBy("component").agg(
        count("*").alias("group_devices"),
        total("mounts").alias("group_mounts"),
        total("capacity").alias("group_capacity_mb"),
    )
    enriched = skew_join(
        members.select("device_fk", "component"), group_totals, "component"
    )
    return enriched.withColumnRenamed("component", "group_device_fk")


def shared_storage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices connected by shared volumes, counting each volume's capacity once."""
    tables = Inventory(spark, data_dir)
    return group_by_shared_storage(tables.device_resources, tables.mountpoints)
