"""Common listing queries for IP addresses and DNS records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from stocktake.functions.addresses import strip_prefix_length, with_prefix_length
from stocktake.operators.lists import aggregate_aligned_lists
from stocktake.operators.substrings import substring_join
from stocktake.plans.relations import select_lookup, look_up, filter_has_device
from stocktake.plans.report.lists import LIST_SEPARATOR
from stocktake.sources.inventory import Inventory


def address_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IP addresses without their prefix length, the format scanners expect."""
    return Inventory(spark, data_dir).ip_addresses.select(
        "ipaddress_pk",
        "device_fk",
        strip_prefix_length(col("ip_address")).alias("host"),
    )


def prefixed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IP addresses in CIDR notation, the format firewalls expect."""
    return Inventory(spark, data_dir).ip_addresses.select(
        "ipaddress_pk",
        "device_fk",
        with_prefix_length(col("ip_address")).alias("address"),
    )


def interface_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each device's interface labels in sorted order, with one entry per address."""
    addresses = filter_has_device(Inventory(spark, data_dir).ip_addresses)
    labels = addresses.withColumnRenamed("label", "labels")
    return aggregate_aligned_lists(labels, "device_fk", ["labels"], LIST_SEPARATOR)


def zone_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the DNS records of every known zone."""
    tables = Inventory(spark, data_dir)
    zones = select_lookup(tables.lookups, "dnszone", "dnszone_fk", zone="name")
    records = tables.dns_records.join(zones, "dnszone_fk")
    return records.select("dnsrecord_pk", "zone", "name", "type", "content")


def dns_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DNS record's FQDN, or null if the record name or zone name is missing."""
    tables = Inventory(spark, data_dir)
    records = look_up(
        tables.dns_records, tables.lookups, "dnszone", "dnszone_fk", zone="name"
    )
    return records.select(
        "dnsrecord_pk", concat("name", lit("."), "zone").alias("full_name")
    )


def text_record_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the TXT records (e.g. SPF) that contain each address, for review before changing it."""
    txt_records = Inventory(spark, data_dir).dns_records.where(col("type") == "TXT")
    contents = txt_records.select("dnsrecord_pk", "content")
    return substring_join(address_hosts(spark, data_dir), "host", contents, "content")
