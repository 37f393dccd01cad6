"""Report columns that aggregate multiple values per device into a delimited string."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from stocktake.functions.addresses import strip_prefix_length, with_prefix_length
from stocktake.operators.lists import aggregate_aligned_lists, concat_distinct
from stocktake.operators.substrings import substring_join
from stocktake.plans.relations import (
    select_lookup,
    filter_findings,
    look_up,
    select_processors,
    filter_has_device,
)
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

# Delimiters for the report's list columns.
LIST_SEPARATOR = " | "
CPU_SEPARATOR = ","


def _get_list_sizes(counts: DataFrame | None, count_col: str) -> DataFrame | None:
    return None if counts is None else counts.withColumnRenamed(count_col, "count")


def list_network_shares(
    discoveries: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """List each device's network share names in sorted order, keeping duplicates.

    Pass a materialized `count_findings` result as `counts` to avoid an extra scan of the findings.
    """
    shares = filter_has_device(filter_findings(discoveries, "networkshare"))
    share_names = shares.select("device_fk", col("name").alias("network_shares"))
    sizes = _get_list_sizes(counts, "shares_discovered")
    return aggregate_aligned_lists(
        share_names, "device_fk", ["network_shares"], LIST_SEPARATOR, sizes=sizes
    )


def list_filesystems(
    mountpoints: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """List each device's sorted, distinct filesystems (not mount paths) in `mount_points`.

    Pass a materialized `count_mounts` result as `counts` to avoid an extra scan of the mounts.
    """
    filesystems = filter_has_device(mountpoints).select(
        "device_fk", col("filesystem").alias("mount_points")
    )
    options = {"distinct": True, "sizes": _get_list_sizes(counts, "mounts_discovered")}
    return aggregate_aligned_lists(
        filesystems, "device_fk", ["mount_points"], LIST_SEPARATOR, **options
    )


def list_cpus(discoveries: DataFrame, lookups: DataFrame) -> DataFrame:
    """List the distinct CPU models and manufacturers of each device for which both are known."""
    cpus = look_up(
        select_processors(discoveries, lookups),
        lookups,
        "vendor",
        "vendor_fk",
        maker="name",
    )
    lists_df = cpus.groupBy("device_fk").agg(
        concat_distinct("model", CPU_SEPARATOR).alias("cpu_model"),
        concat_distinct("maker", CPU_SEPARATOR).alias("cpu_manufacturer"),
    )
    return lists_df.dropna()


def _match_dns_records(
    ip_addresses: DataFrame, dns_records: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Join each device IP address to the DNS records in known zones whose content contains it."""
    address = col("ip_address")
    addresses = filter_has_device(ip_addresses).select(
        "device_fk",
        strip_prefix_length(address).alias("host"),
        with_prefix_length(address).alias("all_listener_device_ips"),
        col("label").alias("all_labels"),
    )
    records = dns_records.join(
        select_lookup(lookups, "dnszone", "dnszone_fk", zone="name"), "dnszone_fk"
    )
    fqdn_records = records.select(
        "content", concat("name", lit("."), "zone").alias("dns_records")
    )
    return substring_join(addresses, "host", fqdn_records, "content").drop("host")


def list_dns_names(
    ip_addresses: DataFrame, dns_records: DataFrame, lookups: DataFrame
) -> DataFrame:
    """List the IP address, label and FQDN of every DNS record match for each device.

    Only records in a known zone are included. Matching is by substring, so 10.0.0.1 also matches
    a record containing 10.0.0.15.
    """
    matches = materialize(_match_dns_records(ip_addresses, dns_records, lookups))
    sort_cols = ["all_listener_device_ips", "dns_records", "all_labels"]
    # Duplicates occur only if a device has the same address twice or its records share a name.
    lists_df = aggregate_aligned_lists(
        matches, "device_fk", sort_cols, LIST_SEPARATOR, few_repeats=True
    )
    return lists_df.select(matches.columns)


def count_list_entries(tables: Inventory) -> DataFrame:
    """Count source rows by device, list name and entry.

    Unlike the delimited lists, this long format has no limit on entries per device and remains
    unambiguous when an entry contains the separator.
    """
    shares = filter_findings(tables.discoveries, "networkshare")
    sources = (
        shares.select("device_fk", col("name").alias("network_shares")),
        tables.mountpoints.select("device_fk", col("filesystem").alias("mount_points")),
        _match_dns_records(tables.ip_addresses, tables.dns_records, tables.lookups),
    )
    unpivoted_dfs = (
        df.unpivot("device_fk", None, "list_name", "entry") for df in sources
    )
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .dropna()
        .groupBy("device_fk", "list_name", "entry")
        .agg(count("*").alias("occurrences"))
    )


def network_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's network shares as a delimited string, sorted so runs are comparable."""
    return list_network_shares(Inventory(spark, data_dir).discoveries)


def mounted_filesystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's distinct mounted filesystems as a sorted, delimited string."""
    return list_filesystems(Inventory(spark, data_dir).mountpoints)


def cpu_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's distinct CPU models and manufacturers, sorted."""
    tables = Inventory(spark, data_dir)
    return list_cpus(tables.discoveries, tables.lookups)


def ip_dns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's IP addresses that appear in DNS, with their labels and record names."""
    tables = Inventory(spark, data_dir)
    return list_dns_names(tables.ip_addresses, tables.dns_records, tables.lookups)


def device_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's share, filesystem and DNS lists in a joinable long format."""
    return count_list_entries(Inventory(spark, data_dir))
