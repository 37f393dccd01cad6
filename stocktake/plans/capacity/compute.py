"""CPU and memory capacity by location, host and OS support status."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lit,
    when,
)

from stocktake.functions.aggregates import or_zero, total
from stocktake.functions.hardware import finite_or_null, ram_mb, total_cores
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_os_lifecycles, look_up
from stocktake.sources.inventory import Inventory

_LOCATION_KEYS = {
    "calculated_building_fk": "building_fk",
    "calculated_room_fk": "room_fk",
    "calculated_rack_fk": "rack_fk",
}
_ROLLUP_LEVELS = ["rack", "room", "building", "total"]


def roll_up_locations(devices: DataFrame, lookups: DataFrame) -> DataFrame:
    """Roll up capacity by location. Null keys form groups, so each level sums to the grand total."""
    devices_with_size = look_up(
        devices, lookups, "hardware", "hardware_fk", size="size"
    )
    by_rack = devices_with_size.withColumnsRenamed(_LOCATION_KEYS).groupBy(
        *_LOCATION_KEYS.values()
    )
    measures = {
        "devices": count("*"),
        "cores": total(total_cores()),
        "ram_mb": total(finite_or_null(ram_mb())),
        "rack_units": total(finite_or_null(col("size"))),
    }
    # Pre-aggregate by rack, because a rollup duplicates each input row once per level.
    rolled_up = (
        by_rack.agg(*(expr.alias(name) for name, expr in measures.items()))
        .rollup(*_LOCATION_KEYS.values())
        .agg(
            get(lit(_ROLLUP_LEVELS), bit_count(grouping_id())).alias("level"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    enriched = look_up(
        rolled_up, lookups, "building", "building_fk", building_name="name"
    )
    return enriched.select(
        "level", *_LOCATION_KEYS.values(), "building_name", *measures
    )


def measure_overcommit(devices: DataFrame) -> DataFrame:
    """Compare each virtual host's cores and RAM with the totals of its direct in-service guests."""
    is_guest = (col("type") == "virtual") & (col("host_device_fk") != col("device_pk"))
    guest_totals = (
        devices.where(is_guest & col("in_service"))
        .groupBy(col("host_device_fk").alias("device_pk"))
        .agg(
            count("*").alias("guests"),
            F.sum(total_cores()).alias("guest_cores"),
            F.sum(finite_or_null(ram_mb())).alias("guest_ram_mb"),
        )
    )
    hosts = devices.where("virtual_host").select(
        "device_pk",
        total_cores().alias("host_cores"),
        finite_or_null(ram_mb()).alias("host_ram_mb"),
    )

    def overcommit_ratio(guest_col: str, host_col: str) -> Column:
        return when(col(host_col) > 0, or_zero(guest_col) / col(host_col))

    return hosts.join(guest_totals, "device_pk", "left").select(
        "device_pk",
        or_zero("guests").alias("guests"),
        "host_cores",
        or_zero("guest_cores").alias("guest_cores"),
        overcommit_ratio("guest_cores", "host_cores").alias("core_ratio"),
        "host_ram_mb",
        or_zero("guest_ram_mb").alias("guest_ram_mb"),
        overcommit_ratio("guest_ram_mb", "host_ram_mb").alias("ram_ratio"),
    )


def count_support_exposure(
    devices: DataFrame, lookups: DataFrame, day: date
) -> DataFrame:
    """Count in-service devices by support status as of `day`, using each release's earliest dates."""
    release_keys = ["os_fk", "os_version"]
    earliest_dates = (
        select_os_lifecycles(lookups)
        .groupBy(release_keys)
        .agg(F.min("eol").alias("eol"), F.min("eos").alias("eos"))
    )
    status = (
        when(col("eos") < day, "unsupported")
        .when(col("eol") < day, "end_of_life")
        .when(coalesce("eos", "eol").isNotNull(), "supported")
        .otherwise("unknown")
    )
    return (
        skew_join(devices.where("in_service"), earliest_dates, release_keys, "left")
        .groupBy("os_name", "service_level", status.alias("status"))
        .agg(
            count("*").alias("devices"),
            total(total_cores()).alias("cores"),
            F.min("eos").alias("earliest_eos"),
        )
    )


def location_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total devices, cores, RAM and rack units per rack, room and building, and overall."""
    tables = Inventory(spark, data_dir)
    return roll_up_locations(tables.devices, tables.lookups)


def host_overcommit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each virtual host's cores and RAM with the amounts allocated to its guests."""
    return measure_overcommit(Inventory(spark, data_dir).devices)


def os_support_exposure(
    spark: SparkSession, data_dir: str, *, day: date = date(2025, 7, 1)
) -> DataFrame:
    """Count in-service devices and cores by operating system, service level and support status."""
    tables = Inventory(spark, data_dir)
    return count_support_exposure(tables.devices, tables.lookups, day)
