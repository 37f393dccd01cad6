"""Timestamped CSV snapshots: one folder ``<query>-<yyyyMMddHHmmss>.csv`` for each run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from stocktake.files import Folder
from stocktake.operators.numbering import add_row_numbers_from_chunks
from stocktake.sources.csv_files import read_csv, write_csv
from stocktake.workspace import materialize

_SNAPSHOT_NAME_PATTERN = (
    r"(?s)\A(.+)-(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\.csv\z"
)


def snapshot_name(query_name: str, run_at: datetime) -> str:
    """Return the snapshot folder name for a query and run time."""
    return f"{query_name}-{run_at:%Y%m%d%H%M%S}.csv"


def snapshot_name_column(query_name: str, run_at: Column) -> Column:
    """Build the equivalent of `snapshot_name` for a TIMESTAMP_NTZ column."""
    timestamp_str = left(translate(run_at.cast("string"), "-: ", ""), lit(14))
    return concat(lit(f"{query_name}-"), timestamp_str, lit(".csv"))


def parse_run_time(name: Column) -> Column:
    """Parse the run time from a snapshot name; return null if the name or timestamp is invalid."""
    timestamp_str = regexp_replace(name, _SNAPSHOT_NAME_PATTERN, "$2-$3-$4 $5:$6:$7")
    return when(
        name.rlike(_SNAPSHOT_NAME_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def parse_query_name(name: Column) -> Column:
    """Parse the query name from a snapshot name; return null whenever `parse_run_time` does."""
    return when(
        parse_run_time(name).isNotNull(),
        regexp_extract(name, _SNAPSHOT_NAME_PATTERN, 1),
    )


def get_output_folder(spark: SparkSession, output_dir: str) -> Folder:
    """Return the snapshot output folder. It must already exist, to catch mistyped paths."""
    folder = Folder(spark, output_dir)
    if not folder.is_directory():
        raise NotADirectoryError(f"output path '{output_dir}' is not a directory")
    return folder


def resolve_new_snapshot_folder(
    spark: SparkSession, output_dir: str, query_name: str, run_at: datetime
) -> Folder:
    """Return a new snapshot's target folder, or raise if it is unusable, so jobs can fail fast."""
    target = get_output_folder(spark, output_dir).child(
        snapshot_name(query_name, run_at)
    )
    if target.exists():
        raise FileExistsError(f"snapshot '{target.path}' exists already")
    return target


def write_snapshot(
    df: DataFrame, output_dir: str, query_name: str, run_at: datetime
) -> str:
    """Write `df` as a snapshot and return its path.

    The snapshot becomes visible only once complete and never overwrites an existing one.
    """
    target = resolve_new_snapshot_folder(
        df.sparkSession, output_dir, query_name, run_at
    )
    with Folder(df.sparkSession, output_dir).staging() as staging:
        staged_folder = staging.child("snapshot")
        write_csv(df, staged_folder.path)
        staged_folder.rename_to(target)
    return target.path


def read_with_record_numbers(
    spark: SparkSession, path: str, schema: StructType, *columns: str
) -> DataFrame:
    """Read `columns` from a snapshot, adding a 1-based `record_no` that spans all its files."""
    # Part numbers exceed five digits in very large outputs, so sort by file name length first.
    file_name = col("_metadata.file_name")
    records = read_csv(spark, path, schema).select(
        *columns,
        struct(length(file_name).alias("length"), file_name.alias("name")).alias(
            "file"
        ),
        monotonically_increasing_id().alias("serial"),
    )
    numbered = add_row_numbers_from_chunks(
        materialize(records), [], piece="file", serial="serial"
    )
    return numbered.select(col("position").alias("record_no"), *columns)
