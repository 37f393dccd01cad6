"""Reconciliation of DNS records with inventory IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, count, lit, when

from stocktake.functions.addresses import strip_prefix_length, with_prefix_length
from stocktake.operators.joins import skew_join
from stocktake.operators.substrings import candidate_substrings, substring_join
from stocktake.plans.relations import select_devices_as_fk, look_up
from stocktake.sources.inventory import Inventory

ADDRESS_RECORD_TYPES = ("A", "AAAA")

# A match adjacent to one of these characters is part of a longer token, not a whole address.
_ADDRESS_CHAR_CLASS = "[A-Za-z0-9.]"


def _with_host(ip_addresses: DataFrame) -> DataFrame:
    return ip_addresses.withColumn(
        "host", strip_prefix_length(col("ip_address"))
    ).where(col("host") != "")


def match_addresses(ip_addresses: DataFrame, dns_records: DataFrame) -> DataFrame:
    """Join IPs to the DNS records containing them; `whole_address` is false for partial matches."""
    records = dns_records.select("dnsrecord_pk", "content")
    matches = substring_join(
        _with_host(ip_addresses), "host", records, "content", _ADDRESS_CHAR_CLASS
    )
    return matches.select(
        "ipaddress_pk",
        "dnsrecord_pk",
        "device_fk",
        "host",
        col("whole").alias("whole_address"),
    )


def find_unlisted_addresses(
    ip_addresses: DataFrame,
    dns_records: DataFrame,
    lookups: DataFrame,
    devices: DataFrame,
) -> DataFrame:
    """Return IPs of known devices that match no DNS record in a known zone, with the reason.

    Matches are aggregated per host before the join to avoid generating every address-record pair.
    """
    addresses = _with_host(ip_addresses)
    records = look_up(
        dns_records, lookups, "dnszone", "dnszone_fk", zone_pk="lookup_pk"
    )
    host_matches = (
        candidate_substrings(
            records.select("content", "zone_pk"), "content", addresses, "host"
        )
        .groupBy("host")
        .agg((count("zone_pk") > 0).alias("in_known_zone"))
    )
    in_known_zone = col("in_known_zone")
    return (
        skew_join(addresses, host_matches, "host", "left")
        .where(~in_known_zone.eqNullSafe(True))
        .join(
            select_devices_as_fk(devices, col("name").alias("device_name")), "device_fk"
        )
        .select(
            "ipaddress_pk",
            "device_fk",
            "device_name",
            with_prefix_length(col("ip_address")).alias("address"),
            when(in_known_zone.isNull(), "no_record")
            .otherwise("unknown_zone")
            .alias("reason"),
        )
    )


def find_stale_records(
    dns_records: DataFrame,
    ip_addresses: DataFrame,
    devices: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Return A and AAAA records whose content matches no IP address of an in-service device."""
    device_statuses = select_devices_as_fk(
        devices, col("in_service").eqNullSafe(True).alias("serving")
    )
    # `serving` is null for an address with no known device, otherwise whether any is in service.
    ip_statuses = (
        _with_host(ip_addresses)
        .join(device_statuses, "device_fk", "left")
        .groupBy(col("host").alias("content"))
        .agg(count("*").alias("addresses"), bool_or("serving").alias("serving"))
    )
    records = dns_records.where(col("type").isin(*ADDRESS_RECORD_TYPES))
    stale_records = skew_join(records, ip_statuses, "content", "left").where(
        ~col("serving").eqNullSafe(True)
    )
    reason = (
        when(col("addresses").isNull(), "unknown_address")
        .when(col("serving").isNull(), "no_device")
        .otherwise("not_in_service")
    )
    return look_up(stale_records, lookups, "dnszone", "dnszone_fk", zone="name").select(
        "dnsrecord_pk",
        concat("name", lit("."), "zone").alias("full_name"),
        "content",
        reason.alias("reason"),
    )


def ip_dns_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DNS records containing each IP, distinguishing whole from partial matches."""
    tables = Inventory(spark, data_dir)
    return match_addresses(tables.ip_addresses, tables.dns_records)


def addresses_without_dns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device IP addresses that the report counts but omits from its DNS lists."""
    tables = Inventory(spark, data_dir)
    return find_unlisted_addresses(
        tables.ip_addresses, tables.dns_records, tables.lookups, tables.devices
    )


def stale_dns_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address records that no longer resolve to an in-service device."""
    tables = Inventory(spark, data_dir)
    return find_stale_records(
        tables.dns_records, tables.ip_addresses, tables.devices, tables.lookups
    )
