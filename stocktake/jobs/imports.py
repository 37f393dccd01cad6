"""Index, validate and load the CSV exports that teams have saved.

Exports are stored as one row per record (`file_name`, `record_no`, `record_text`), where record 0
is the header. Rows with the same file name and record number are duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_if,
    get,
    size,
    when,
)

from stocktake.files import join_path
from stocktake.functions.aggregates import or_zero, total
from stocktake.functions.csv_fields import unquote_field, cast_field, split_raw_fields
from stocktake.operators.joins import skew_join
from stocktake.operators.numbering import add_group_row_numbers
from stocktake.sources import schemas
from stocktake.sources.inventory import Inventory
from stocktake.sources.snapshots import parse_query_name, parse_run_time
from stocktake.sources.stored_table import StoredTable
from stocktake.workspace import materialize, materialized, resolve_work_folder

EXPORT_SCHEMA = schemas.make_schema(
    device_pk=schemas.KEY,
    last_edited=schemas.TIME,
    name=schemas.TEXT,
    in_service=schemas.FLAG,
    ram=schemas.REAL,
    bios_release_date=schemas.DATE,
    notes=schemas.TEXT,
)
EXPORT_HEADER = ",".join(EXPORT_SCHEMA.names)


def _is_header() -> Column:
    return col("record_no") == 0


def _is_expected_header() -> Column:
    return _is_header() & (col("record_text") == EXPORT_HEADER)


def _is_data_record() -> Column:
    return col("record_no") > 0


def validate_records(export_records: DataFrame) -> DataFrame:
    """Deduplicate and parse data records. Invalid ones keep their raw text and get a `reason`."""
    headers_df = materialize(
        export_records.where(_is_header())
        .groupBy("file_name")
        .agg(bool_or(_is_expected_header()).alias("header_ok"))
    )
    records_df = skew_join(
        export_records.where(_is_data_record()).distinct(),
        headers_df,
        "file_name",
        "left",
    )

    fields = col("fields")
    reason = (
        when(col("header_ok").isNull(), "missing_header")
        .when(~col("header_ok"), "different_header")
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) < len(EXPORT_SCHEMA), "too_short")
        .when(size(fields) > len(EXPORT_SCHEMA), "too_long")
        .when(col("device_pk").isNull(), "bad_device_pk")
    )
    text_exprs, typed_exprs = {}, {}
    for index, field in enumerate(EXPORT_SCHEMA):
        text_col = f"{field.name}_text"
        text_exprs[text_col] = unquote_field(get(fields, index))
        typed_exprs[field.name] = cast_field(
            col(text_col), field.dataType.simpleString()
        )
        reason = reason.when(
            (col(text_col) != "") & col(field.name).isNull(), f"bad_{field.name}"
        )

    is_rejected = col("reason").isNotNull()
    return (
        records_df.withColumn("fields", split_raw_fields(col("record_text")))
        .withColumns(text_exprs)
        .withColumns(typed_exprs)
        .withColumn("reason", reason)
        .select(
            "file_name",
            "record_no",
            *(when(~is_rejected, col(name)).alias(name) for name in typed_exprs),
            when(is_rejected, col("record_text")).alias("record_text"),
            "reason",
        )
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed `validate_records`."""
    return validated_df.where(col("reason").isNull()).drop("record_text", "reason")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the file, number, raw text and reason of records that failed `validate_records`."""
    return validated_df.where(col("reason").isNotNull()).drop(*EXPORT_SCHEMA.names)


def load_exports(export_records: DataFrame, work_dir: str) -> DataFrame:
    """Overwrite the ``records`` and ``quarantine`` tables in `work_dir` and return ``records``."""
    records_table, quarantine_table = (
        StoredTable(export_records.sparkSession, join_path(work_dir, name))
        for name in ("records", "quarantine")
    )
    with materialized(validate_records(export_records)) as validated_df:
        quarantine_table.replace(get_rejected_records(validated_df))
        records_table.replace(get_valid_records(validated_df))
    return records_table.read()


def audit_exports(export_records: DataFrame) -> DataFrame:
    """Return each file's header status and counts of duplicate, missing and malformed records."""
    field_count = col("width")

    def count_data_records(condition: Column) -> Column:
        return count_if(_is_data_record() & condition)

    header_status = when(bool_or("header_ok"), "ok").when(
        bool_or(_is_header()), "different"
    )
    record_count = count_if(_is_data_record())
    return (
        export_records.groupBy(
            "file_name",
            "record_no",
            _is_expected_header().alias("header_ok"),
            array_size(split_raw_fields(col("record_text"))).alias("width"),
        )
        .agg(count("*").alias("copies"))
        .groupBy("file_name")
        .agg(
            header_status.otherwise("missing").alias("header"),
            record_count.alias("records"),
            total(when(_is_data_record(), col("copies") - 1)).alias("repeats"),
            (
                or_zero(F.max(when(_is_data_record(), col("record_no")))) - record_count
            ).alias("missing"),
            count_data_records(field_count.isNull()).alias("bad_quoting"),
            count_data_records(field_count < len(EXPORT_SCHEMA)).alias("too_short"),
            count_data_records(field_count > len(EXPORT_SCHEMA)).alias("too_long"),
        )
    )


def index_exports(export_records: DataFrame) -> DataFrame:
    """Return each file's query, run time, record count and count change since the previous run."""
    files_df = (
        export_records.select("file_name", "record_no")
        .distinct()
        .groupBy("file_name")
        .agg(count_if(_is_data_record()).alias("records"))
        .select(
            "file_name",
            parse_query_name(col("file_name")).alias("query_name"),
            parse_run_time(col("file_name")).alias("run_at"),
            "records",
        )
    )
    # The archive may be skewed by query, so compare consecutive runs with a self-join, not a window.
    runs_df = add_group_row_numbers(files_df, ["query_name"], ["run_at", "file_name"])
    position = col("position")
    has_run_time = col("run_at").isNotNull()
    previous_runs_df = runs_df.select(
        "query_name",
        (position + 1).alias("position"),
        col("records").alias("records_before"),
    )
    return runs_df.join(previous_runs_df, ["query_name", "position"], "left").select(
        *files_df.columns,
        (has_run_time & (position == col("group_size"))).alias("is_latest"),
        (col("records") - col("records_before")).alias("record_change"),
    )


def csv_export_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load the saved exports into a typed table, quarantining records that violate the schema."""
    export_records = Inventory(spark, data_dir).export_records
    return load_exports(
        export_records, resolve_work_folder(spark, work_dir, "export-load")
    )


def csv_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved export's header and count its duplicate, missing and malformed records."""
    return audit_exports(Inventory(spark, data_dir).export_records)


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved exports by query and run time, flagging each query's latest run."""
    return index_exports(Inventory(spark, data_dir).export_records)
