"""Host hierarchies and building outage impact analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, substring_index

from stocktake.functions.filesystems import remote_host
from stocktake.functions.text import normalize_text
from stocktake.operators.forests import find_roots
from stocktake.operators.joins import skew_join
from stocktake.operators.paths import shortest_distances
from stocktake.plans.relations import select_devices_as_fk
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize


def trace_host_chains(devices: DataFrame) -> DataFrame:
    """Find each device's root host, depth and dependents. An unknown host ends the chain."""
    hosts = devices.select(col("device_pk").alias("parent"))
    parents = devices.join(hosts, col("host_device_fk") == col("parent"), "left")
    return find_roots(parents.select(col("device_pk").alias("node"), "parent")).toDF(
        "device_pk", "root_device_pk", "depth", "dependents", "looped"
    )


def _node_id(device_col: str, is_name: Column | bool = False) -> Column:
    """Build the node ID for a device, or for a shared name keyed by its smallest device key."""
    return struct(col(device_col).alias("device_pk"), lit(is_name).alias("is_name"))


def _edge_columns(source: Column, target: Column, length: int) -> list[Column]:
    return [source.alias("node"), target.alias("target"), lit(length).alias("length")]


def _build_dependency_edges(devices: DataFrame, mountpoints: DataFrame) -> DataFrame:
    """Build edges from each known device to its host and its file servers.

    When several devices share a name, clients link to an intermediate name node with zero-length
    edges to those devices. This takes clients + devices edges instead of clients * devices.
    """
    device_names = devices.select("device_pk", normalize_text("name").alias("server"))
    name_groups = device_names.groupBy("server").agg(
        F.min("device_pk").alias("least_pk"), (count("*") > 1).alias("is_shared")
    )
    server = substring_index(remote_host(), ".", 1).alias("server")
    clients = mountpoints.select("device_fk", server).join(
        select_devices_as_fk(devices), "device_fk"
    )
    server_edges = skew_join(clients, name_groups, "server").select(
        _edge_columns(_node_id("device_fk"), _node_id("least_pk", col("is_shared")), 1)
    )
    shared_name_edges = skew_join(
        device_names, name_groups.where("is_shared"), "server"
    ).select(_edge_columns(_node_id("least_pk", True), _node_id("device_pk"), 0))
    host_edges = devices.where(col("host_device_fk").isNotNull()).select(
        _edge_columns(_node_id("device_pk"), _node_id("host_device_fk"), 1)
    )
    return host_edges.union(server_edges).union(shared_name_edges).distinct()


def measure_outage_impact(devices: DataFrame, mountpoints: DataFrame) -> DataFrame:
    """Count the devices that depend on each building, by number of dependency hops.

    Most devices have no dependents, so the shortest-path search runs only on those that do.
    A final join extends the distances to all devices.
    """
    edges = materialize(_build_dependency_edges(devices, mountpoints))
    initial_distances = devices.where(col("calculated_building_fk").isNotNull()).select(
        _node_id("device_pk").alias("node"),
        col("calculated_building_fk").alias("goal"),
        lit(0).alias("hops"),
    )
    providers = edges.select(col("target").alias("node")).distinct()
    distances = shortest_distances(
        skew_join(edges, providers, "node"), initial_distances.join(providers, "node")
    )
    edges_with_distances = skew_join(
        edges, distances.withColumnRenamed("node", "target"), "target"
    )
    return (
        edges_with_distances.select(
            "node", "goal", (col("hops") + col("length")).alias("hops")
        )
        .unionByName(initial_distances)
        .where(~col("node.is_name"))
        .groupBy("node.device_pk", col("goal").alias("building_fk"))
        .agg(F.min("hops").cast("int").alias("hops"))
        .join(devices.select("device_pk", "in_service"), "device_pk")
        .groupBy("building_fk", "hops")
        .agg(
            count("*").alias("devices"),
            count_if("in_service").alias("in_service_devices"),
        )
    )


def host_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's root host, depth in the host hierarchy and dependents."""
    return trace_host_chains(Inventory(spark, data_dir).devices)


def building_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices that depend on each building, directly or through hosts and file servers."""
    tables = Inventory(spark, data_dir)
    return measure_outage_impact(tables.devices, tables.mountpoints)
