"""Device clustering by cores and RAM, as a basis for standard machine sizes."""

import math
from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    get,
    lit,
    log2,
    xxhash64,
)

from stocktake.functions.hardware import finite_or_null, ram_mb, total_cores
from stocktake.operators.joins import skew_join
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

_FEATURE_COLUMNS = ["log_cores", "log_ram"]

# K-means samples initial centroids per partition, so partitioning must depend only on the data.
_POINTS_PER_TASK = 100_000
_MAX_ATTEMPTS = 10


def _geometric_mean(log_col: str) -> Column:
    """Return the device-weighted geometric mean, using an exact, order-independent decimal sum."""
    exact_sum = F.sum(col(log_col).cast("decimal(17,13)") * col("devices"))
    return F.pow(2, (exact_sum / F.sum("devices")).cast("double"))


def _get_sorted_centroids(assignments: DataFrame) -> list[Row]:
    """Collect one centroid per cluster, in ascending order of RAM and then cores."""
    centroids = assignments.groupBy("cluster").agg(
        _geometric_mean("log_cores").alias("center_cores"),
        _geometric_mean("log_ram").alias("center_ram_mb"),
    )
    return sorted(
        centroids.collect(), key=lambda row: (row.center_ram_mb, row.center_cores)
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> tuple[DataFrame, list[Row]]:
    """Return cluster assignments and centroids, retrying with a new seed if a cluster is empty."""
    num_points = points.count()
    if num_points <= num_clusters:
        assignments = points.withColumn("cluster", xxhash64(*_FEATURE_COLUMNS))
        return assignments, _get_sorted_centroids(assignments)
    points = points.withColumn("features", array_to_vector(array(*_FEATURE_COLUMNS)))
    num_partitions = math.ceil(num_points / _POINTS_PER_TASK)
    train_df = points.repartition(
        num_partitions, *_FEATURE_COLUMNS
    ).sortWithinPartitions(_FEATURE_COLUMNS)
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            weightCol="devices",
            predictionCol="cluster",
            seed=seed,
            initSteps=2 + seed,
            maxIter=200,
            tol=1e-9,
        )
        assignments = kmeans.fit(train_df).transform(points)
        centroids = _get_sorted_centroids(assignments)
        if len(centroids) == num_clusters:
            return assignments, centroids
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty classes in {_MAX_ATTEMPTS} attempts"
    )


def cluster_size_classes(devices: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return the size class and centroid of each device with valid cores and RAM.

    K-means is fitted on the distinct log2-scaled (cores, RAM) pairs, weighted by device count.
    """
    device_sizes = (
        devices.select(
            "device_pk",
            total_cores().alias("cores"),
            finite_or_null(ram_mb()).alias("ram_mb"),
        )
        .where((col("cores") > 0) & (col("ram_mb") > 0))
        .withColumns({"log_cores": log2("cores"), "log_ram": log2("ram_mb")})
    )
    points = materialize(
        device_sizes.groupBy(_FEATURE_COLUMNS).agg(count("*").alias("devices"))
    )
    assignments, centroids = _fit_kmeans(points, num_clusters)

    def map_cluster_to(values: Iterable, dtype: str) -> Column:
        cluster_ids = lit([row.cluster for row in centroids]).cast("array<bigint>")
        position = array_position(cluster_ids, col("cluster")).cast("int")
        return get(lit(list(values)).cast(f"array<{dtype}>"), position - 1)

    return skew_join(
        device_sizes, assignments.select(*_FEATURE_COLUMNS, "cluster"), _FEATURE_COLUMNS
    ).select(
        "device_pk",
        "cores",
        "ram_mb",
        map_cluster_to(range(1, len(centroids) + 1), "int").alias("size_class"),
        map_cluster_to((row.center_cores for row in centroids), "double").alias(
            "center_cores"
        ),
        map_cluster_to((row.center_ram_mb for row in centroids), "double").alias(
            "center_ram_mb"
        ),
    )


def device_sizing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into six size classes by cores and RAM."""
    return cluster_size_classes(Inventory(spark, data_dir).devices)
