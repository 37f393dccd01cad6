"""Software co-occurrence analysis to find cloned machines and candidates for standard images."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from stocktake.operators.itemsets import find_frequent_itemsets
from stocktake.operators.similarity import find_similar_sets
from stocktake.plans.software.install_base import select_installations
from stocktake.sources.inventory import Inventory


def find_similar_profiles(
    discoveries: DataFrame, min_percent: int = 80, min_releases: int = 10
) -> DataFrame:
    """Find device pairs whose release sets have a Jaccard similarity of at least `min_percent`."""
    pairs = find_similar_sets(
        select_installations(discoveries),
        owner="device_fk",
        member=["title", "version"],
        threshold=Fraction(min_percent, 100),
        min_size=min_releases,
    )
    return pairs.withColumnsRenamed({"owner_a": "device_a", "owner_b": "device_b"})


def find_bundles(
    discoveries: DataFrame, min_percent: int = 2, min_devices: int = 5
) -> DataFrame:
    """Find title pairs and triples that meet the minimum support. `title_3` is empty for pairs."""
    bundles = find_frequent_itemsets(
        select_installations(discoveries),
        "device_fk",
        "title",
        Fraction(min_percent, 100),
        min_devices,
    )
    return bundles.select(
        get("items", 0).alias("title_1"),
        get("items", 1).alias("title_2"),
        coalesce(get("items", 2), lit("")).alias("title_3"),
        col("holders").alias("devices"),
        "lift",
    )


def similar_software_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device pairs with nearly identical software, such as clones of the same image."""
    return find_similar_profiles(Inventory(spark, data_dir).discoveries)


def software_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs and triples of software titles that are frequently installed together."""
    return find_bundles(Inventory(spark, data_dir).discoveries)
