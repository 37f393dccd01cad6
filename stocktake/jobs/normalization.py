"""Normalize a saved all-devices CSV into typed tables, for users who only have the exports.

The report has a row for each combination of a device's cloud instances, purchases, lifecycle
entries and storage metrics. Separate tables let each be aggregated without double counting.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, octet_length

from stocktake.files import Folder, join_path, escape_glob
from stocktake.jobs.exports import DEFAULT_RUN_TIME, REPORT_NAME
from stocktake.plans.report.all_devices import (
    REPORT_HEADERS,
    build_report,
    report_schema,
)
from stocktake.session import run_concurrently
from stocktake.sources.csv_files import read_csv, read_csv_as_text
from stocktake.sources.inventory import Inventory
from stocktake.sources.schemas import SchemaError
from stocktake.sources.snapshots import get_output_folder, write_snapshot
from stocktake.workspace import materialized, resolve_work_folder


def _get_column_range(first: str, last: str) -> list[str]:
    headers = list(REPORT_HEADERS.values())
    return headers[headers.index(first) : headers.index(last) + 1]


# Columns of each detail table. A device may have zero or more rows in each.
_DETAIL_TABLE_COLUMNS = {
    "cloud": _get_column_range("vendor_fk", "Cloud Notes"),
    "purchase": _get_column_range("PO Date", "Cost Center Description"),
    "lifecycle": _get_column_range("OS_End of Life", "OS_End of Support"),
    "storage": _get_column_range("Used Space", "Total Free Space"),
}


def _count_non_null(columns: list[str]) -> Column:
    return sum(col(name).isNotNull().cast("int") for name in columns)


def split_report(report_df: DataFrame) -> dict[str, DataFrame]:
    """Split the report into five deduplicated tables.

    Left joins from ``device`` on `device_pk` reconstruct the report, so an all-null detail row is
    only needed when the device also has other rows in that table.
    """
    tables = {
        "device": report_df.drop(*sum(_DETAIL_TABLE_COLUMNS.values(), [])).distinct()
    }
    for name, columns in _DETAIL_TABLE_COLUMNS.items():
        detail_df = report_df.select("device_pk", *columns)
        has_values = _count_non_null(columns) > 0
        populated_df = detail_df.where(has_values).distinct()
        device_keys = populated_df.select("device_pk").distinct()
        tables[name] = populated_df.union(
            detail_df.where(~has_values).distinct().join(device_keys, "device_pk")
        )
    return tables


def normalize_snapshot(
    spark: SparkSession, snapshot_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Split a report snapshot with `split_report`, write the tables and read them back.

    All tables are published together, as ``<output_dir>/<snapshot name without .csv>/<table>.parquet``.
    """
    schema = report_schema()
    if read_csv_as_text(spark, snapshot_path).columns != schema.names:
        raise SchemaError(
            f"the header of '{snapshot_path}' is not that of the all-devices report"
        )
    output = get_output_folder(spark, output_dir)
    target = output.child(
        snapshot_path.rstrip("/").rpartition("/")[2].removesuffix(".csv")
    )
    if target.exists():
        raise FileExistsError(f"'{target.path}' exists already")

    def get_table_path(folder: Folder, name: str) -> str:
        return join_path(folder.path, f"{name}.parquet")

    parsed_df = read_csv(spark, snapshot_path, schema)
    with materialized(parsed_df) as report_df, output.staging() as staging:
        tables = split_report(report_df)
        staged_folder = staging.child("tables")
        writes = (
            partial(df.write.parquet, get_table_path(staged_folder, name))
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
        staged_folder.rename_to(target)
    return {
        name: spark.read.schema(df.schema).parquet(
            escape_glob(get_table_path(target, name))
        )
        for name, df in tables.items()
    }


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
    return df.groupBy(lit(name).alias("table_name"), "device_pk").agg(
        count("*").alias("records"),
        F.sum(_count_non_null(df.drop("device_pk").columns)).alias("filled_values"),
        F.sum(octet_length(concat_ws("", *string_cols))).alias("text_bytes"),
    )


def report_normalization(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the report, normalize the snapshot into five tables and summarize each per device."""
    output_dir = (
        Folder(spark, resolve_work_folder(spark, work_dir, "normalized")).create().path
    )
    snapshot_path = write_snapshot(
        build_report(Inventory(spark, data_dir)), output_dir, REPORT_NAME, run_at
    )
    tables = normalize_snapshot(spark, snapshot_path, output_dir)
    return reduce(
        DataFrame.union, (_summarize_table(name, df) for name, df in tables.items())
    )
