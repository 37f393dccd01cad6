"""Software install base queries for licensing, patching and compliance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    nullif,
    posexplode,
    sort_array,
)

from stocktake.functions.aggregates import most_frequent, total
from stocktake.functions.hardware import total_cores
from stocktake.functions.versions import (
    MAX_EQUIVALENT_VERSIONS,
    is_numeric_version,
    version_sort_key,
)
from stocktake.operators.joins import skew_join
from stocktake.operators.numbering import add_group_row_numbers
from stocktake.plans.relations import (
    select_devices_as_fk,
    select_titled_findings,
    filter_has_device,
)
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize


def select_installations(discoveries: DataFrame) -> DataFrame:
    """Select `device_fk`, `title` and `version` from software findings, keeping duplicates."""
    software = filter_has_device(select_titled_findings(discoveries, "software"))
    return software.select("device_fk", "title", "version")


def count_install_base(discoveries: DataFrame, devices: DataFrame) -> DataFrame:
    """Count in-service devices, cores and versions per title, and find its most common version."""
    in_service_devices = select_devices_as_fk(
        devices.where("in_service"), total_cores().alias("cores")
    )
    installations = skew_join(
        select_installations(discoveries), in_service_devices, "device_fk"
    ).distinct()
    licence_counts = (
        installations.drop("version")
        .distinct()
        .groupBy("title")
        .agg(count("*").alias("devices"), total("cores").alias("cores"))
    )
    version = nullif("version", lit(""))
    version_stats = (
        installations.groupBy("title", "version")
        .agg(count("*").alias("holders"))
        .groupBy("title")
        .agg(
            count(version).alias("versions"),
            most_frequent(version, col("holders")).alias("top_version"),
        )
    )
    return licence_counts.join(version_stats, "title")


def _rank_versions(installations: DataFrame) -> DataFrame:
    """Rank each title's numeric versions in a `place` column, starting at 0 for the newest.

    Numerically equal versions share `versions_behind`; the version string breaks ties in `place`.
    """
    version = col("version")
    version_groups = (
        installations.select("title", "version")
        .distinct()
        .where(is_numeric_version(version))
        .groupBy("title", version_sort_key(version).alias("rank"))
        .agg(sort_array(collect_list(version), asc=False).alias("spellings"))
    )
    ranked_groups = add_group_row_numbers(version_groups, ["title"], [desc("rank")])
    return ranked_groups.select(
        "title",
        (col("position") - 1).alias("versions_behind"),
        posexplode("spellings").alias("place", "version"),
    ).withColumn(
        "place", col("versions_behind") * MAX_EQUIVALENT_VERSIONS + col("place")
    )


def find_outdated(discoveries: DataFrame) -> DataFrame:
    """Find devices whose highest numeric version of a title is below the highest on any device.

    Only distinct versions are parsed and sorted; findings are compared by their rank (`place`).
    """
    installations = select_installations(discoveries)
    ranked_versions = materialize(_rank_versions(installations))
    latest_installed = (
        skew_join(installations, ranked_versions, ["title", "version"])
        .groupBy("device_fk", "title")
        .agg(F.min("place").alias("place"))
    )
    latest_versions = ranked_versions.where("place = 0").select(
        "title", col("version").alias("newest_version")
    )
    outdated_versions = skew_join(
        ranked_versions.where("versions_behind > 0"), latest_versions, "title"
    )
    return skew_join(latest_installed, outdated_versions, ["title", "place"]).select(
        "device_fk",
        "title",
        col("version").alias("installed_version"),
        "newest_version",
        "versions_behind",
    )


def find_missing_baseline(
    discoveries: DataFrame,
    devices: DataFrame,
    min_peers: int = 10,
    min_percent: int = 80,
) -> DataFrame:
    """Find titles missing from a device but installed on at least `min_percent` of its OS peers.

    Devices are joined only to baseline titles, which nearly all of them have, so the join output
    is at most slightly larger than the set of installations.
    """
    device_os = select_devices_as_fk(devices, "os_fk").dropna()
    titles = select_installations(discoveries).drop("version")
    installations = materialize(skew_join(titles, device_os, "device_fk").distinct())
    peer_devices = installations.select("os_fk", "device_fk").distinct()
    peer_counts = peer_devices.groupBy("os_fk").agg(count("*").alias("peers"))
    title_counts = installations.groupBy("os_fk", "title").agg(
        count("*").alias("peers_with_title")
    )
    baseline = materialize(
        skew_join(
            title_counts, peer_counts.where(col("peers") >= min_peers), "os_fk"
        ).where(col("peers_with_title") * 100 >= col("peers") * min_percent)
    )
    baseline_installations = installations.join(
        baseline, ["os_fk", "title"], "left_semi"
    )
    return (
        skew_join(peer_devices, baseline, "os_fk")
        .join(baseline_installations, ["device_fk", "title"], "left_anti")
        .withColumnRenamed("device_fk", "device_pk")
        .select("device_pk", "title", "os_fk", "peers", "peers_with_title")
    )


def software_install_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-service device and core counts for licensing, plus version usage, per title."""
    tables = Inventory(spark, data_dir)
    return count_install_base(tables.discoveries, tables.devices)


def outdated_software(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose latest version of a title is older than the latest on any device."""
    return find_outdated(Inventory(spark, data_dir).discoveries)


def missing_baseline_software(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return software missing from a device but installed on nearly all devices with its OS."""
    tables = Inventory(spark, data_dir)
    return find_missing_baseline(tables.discoveries, tables.devices)
