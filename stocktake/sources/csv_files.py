"""Lossless reading and writing of CSV files with a header.

By default, Spark trims whitespace, escapes quotes with a backslash, ends a record at any line
break, truncates timestamps to milliseconds and reads a quoted empty field as null. These options
follow RFC 4180 instead, with an empty field for null and ``""`` for an empty string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from stocktake.files import escape_glob

# Null sentinel for cases where an empty field cannot be used. U+FDD0 is a Unicode noncharacter,
# so it does not collide with real data.
NULL_MARKER = "\ufdd0no value\ufdd0"

_DIALECT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"'}

_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Unquoted empty fields are always null. Setting a custom null value also stops the reader from
    # parsing quoted empty fields as null.
    "nullValue": NULL_MARKER,
}


def _csv_field_expr(name: str, data_type: DataType) -> str:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"to_json({name})"
    return f"string({name})" if isinstance(data_type, NullType) else name


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON, selecting by position since names may be duplicated."""
    aliases = [f"field_{i}" for i in range(len(df.columns))]
    exprs = [
        _csv_field_expr(name, field.dataType) for name, field in zip(aliases, df.schema)
    ]
    if len(exprs) == 1:
        null_value = (
            NULL_MARKER if isinstance(df.schema[0].dataType, StringType) else ""
        )
        exprs = [f"coalesce(string({exprs[0]}), '{null_value}')"]
    return df.toDF(*aliases).selectExpr(exprs).toDF(*df.columns)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new folder of CSV files, each with a header, preserving any sort order.

    In single-column output, a null would produce a blank line, which CSV tools skip. To avoid
    losing the record, it is written as `NULL_MARKER` for a string column and as ``""`` otherwise.
    """
    writer = _serialize_nested_columns(df).write.options(**_WRITE_OPTIONS)
    writer.partitionBy(*partition_by).csv(str(path))


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with an unknown schema as string columns named after the header."""
    return spark.read.options(**_READ_OPTIONS).csv(escape_glob(path))


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files or folders, failing on any header or value that does not match `schema`.

    Records may span lines, so files are not splittable and parallelism depends on the file count.
    """
    patterns = [
        escape_glob(path) for path in ([paths] if isinstance(paths, str) else paths)
    ]
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    if len(schema) == 1 and schema[0].dataType != StringType():
        reader = reader.option("nullValue", "")
    return reader.csv(patterns)
