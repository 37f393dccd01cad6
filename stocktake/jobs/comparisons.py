"""Diff two runs of the report, or of any query with a key column."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    equal_null,
    get,
    inline,
    lit,
    posexplode,
    to_json,
    when,
    xxhash64,
)

from stocktake.jobs.report_refresh import DEFAULT_CUTOFF
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_devices_as_fk
from stocktake.plans.report.findings import (
    find_updated_devices,
    build_finding_columns,
    received_since,
)
from stocktake.sources.csv_files import read_csv_as_text
from stocktake.sources.inventory import Inventory
from stocktake.workspace import Scratch, materialize


def _to_cell_arrays(
    df: DataFrame, key: str, columns: list[str], is_new: bool
) -> DataFrame:
    """Select the key and pack `columns` into a string array. Names may contain any character."""
    aliases = {name: f"field_{i}" for i, name in enumerate(df.columns)}
    cells_sql = ", ".join(f"string({aliases.get(name, 'NULL')})" for name in columns)
    return df.toDF(*aliases.values()).selectExpr(
        f"{aliases[key]} AS key", f"array({cells_sql}) AS cells", f"{is_new} AS is_new"
    )


def compare_results(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the values added or removed per key and column. Keys need not be unique.

    Rows are compared by hash first, so only rows with changed keys are exploded into cells.
    Nulls are ignored, and a column missing from one side is treated as null on that side.
    """
    if key not in old_df.columns or key not in new_df.columns:
        raise ValueError(f"both results must have the key column '{key}'")
    columns = [
        name for name in dict.fromkeys(old_df.columns + new_df.columns) if name != key
    ]
    combined_df = _to_cell_arrays(old_df, key, columns, False).union(
        _to_cell_arrays(new_df, key, columns, True)
    )

    def symmetric_diff(df: DataFrame, *group_cols: str) -> DataFrame:
        presence_df = df.groupBy(*group_cols).agg(
            F.min("is_new").alias("is_new"), F.max("is_new").alias("any_new")
        )
        return presence_df.where(col("is_new") == col("any_new"))

    hashed_df = combined_df.withColumn("row_hash", xxhash64(to_json("cells")))
    changed_keys = materialize(
        symmetric_diff(hashed_df, "key", "row_hash").select("key").distinct()
    )
    cells_df = (
        skew_join(combined_df, changed_keys, "key", null_safe=True)
        .select("key", "is_new", posexplode("cells").alias("place", "value"))
        .where(col("value").isNotNull())
    )
    return symmetric_diff(cells_df, "key", "place", "value").select(
        col("key").alias(key),
        get(lit(columns), "place").alias("column_name"),
        "value",
        when(col("is_new"), "added").otherwise("removed").alias("change"),
    )


def compare_snapshots(
    spark: SparkSession, old_path: str, new_path: str, key: str
) -> DataFrame:
    """Read two CSV snapshots and diff them with `compare_results`."""
    old_df, new_df = (read_csv_as_text(spark, path) for path in (old_path, new_path))
    return compare_results(old_df, new_df, key)


def _diff_cells(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Compute `compare_results` in one join, for inputs with the same columns and unique keys."""
    columns = [name for name in new_df.columns if name != key]
    old_cells_df, new_cells_df = (
        _to_cell_arrays(df, key, columns, False).select(
            "key", col("cells").alias(change)
        )
        for df, change in ((old_df, "removed"), (new_df, "added"))
    )
    cells = arrays_zip(lit(columns).alias("column_name"), "removed", "added")
    return (
        old_cells_df.join(new_cells_df, "key")
        .select(col("key").alias(key), inline(cells))
        .where(~equal_null("removed", "added"))
        .unpivot([key, "column_name"], ["removed", "added"], "change", "value")
        .where(col("value").isNotNull())
        .select(key, "column_name", "value", "change")
    )


def report_changes(
    spark: SparkSession, data_dir: str, *, since: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the all-devices report values changed by findings received `since` a cutoff.

    Only the seven columns derived from findings are computed, and only for devices with new
    findings.
    """
    tables = Inventory(spark, data_dir)
    updated_devices = find_updated_devices(tables.discoveries, since).join(
        select_devices_as_fk(tables.devices), "device_fk"
    )
    with Scratch() as scratch:
        device_keys = scratch.save(updated_devices)
        old_df, new_df = (
            build_finding_columns(device_keys, findings, tables.lookups, scratch)
            for findings in (
                tables.discoveries.where(~received_since(since)),
                tables.discoveries,
            )
        )
        return materialize(_diff_cells(old_df, new_df, "device_pk"))
