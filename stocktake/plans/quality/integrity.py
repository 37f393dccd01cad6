"""Checks for null and dangling foreign keys, which silently drop report rows or leave blanks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from stocktake.functions.aggregates import total
from stocktake.sources.inventory import Inventory

# Maps table -> foreign key column -> target, which is a table name or "lookups.<kind>".
FOREIGN_KEYS = {
    "devices": {
        "host_device_fk": "devices",
        "os_fk": "lookups.os",
        "hardware_fk": "lookups.hardware",
        "storage_room_fk": "lookups.room",
        "calculated_room_fk": "lookups.room",
        "calculated_rack_fk": "lookups.rack",
        "calculated_building_fk": "lookups.building",
    },
    "discoveries": {"device_fk": "devices", "partmodel_fk": "lookups.partmodel"},
    "mountpoints": {"device_fk": "devices"},
    "device_resources": {"device_fk": "devices"},
    "ip_addresses": {"device_fk": "devices"},
    "cloud_instances": {"device_fk": "devices"},
    "purchase_lines": {"purchase_fk": "purchases"},
    "dns_records": {"dnszone_fk": "lookups.dnszone"},
}

_FOREIGN_KEY_CHECKS = [
    (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
]


def _count_key_references(tables: Inventory) -> DataFrame:
    """Count rows per `check` index and foreign `key` value, scanning each table once."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = (
            struct(lit(check_index).alias("check"), col(column).alias("key"))
            for check_index, (source_table, column) in enumerate(_FOREIGN_KEY_CHECKS)
            if source_table == table
        )
        return getattr(tables, table).select(
            inline(array(*key_structs)), lit(1).alias("uses")
        )

    # Add a zero-count row per check so that checks on empty tables still appear in the result.
    zero_counts = tables.spark.range(
        0, len(_FOREIGN_KEY_CHECKS), numPartitions=1
    ).select(col("id").cast("int"), lit(None).cast("long"), lit(0))
    keys = reduce(DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS)).union(
        zero_counts
    )
    return keys.groupBy("check", "key").agg(F.sum("uses").alias("uses"))


def audit_foreign_keys(tables: Inventory) -> DataFrame:
    """Count the rows with null or dangling values for each column in `FOREIGN_KEYS`."""
    targets = reduce(
        DataFrame.union,
        [
            tables.devices.select(lit("devices"), "device_pk"),
            tables.purchases.select(lit("purchases"), "purchase_pk"),
            tables.lookups.select(concat(lit("lookups."), "kind"), "lookup_pk"),
        ],
    )
    primary_keys = targets.toDF("target", "key").withColumn("found", lit(True))
    target = get(
        lit([FOREIGN_KEYS[table][column] for table, column in _FOREIGN_KEY_CHECKS]),
        "check",
    )
    source_column = get(
        lit([".".join(check) for check in _FOREIGN_KEY_CHECKS]), "check"
    )
    is_dangling = col("key").isNotNull() & col("found").isNull()
    return (
        _count_key_references(tables)
        .withColumn("target", target)
        .join(primary_keys, ["key", "target"], "left")
        .groupBy(source_column.alias("source_column"))
        .agg(
            total("uses").alias("row_count"),
            total(when(col("key").isNull(), col("uses"))).alias("null_rows"),
            total(when(is_dangling, col("uses"))).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_keys"),
        )
    )


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and dangling value counts for each foreign key column."""
    return audit_foreign_keys(Inventory(spark, data_dir))
