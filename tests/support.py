"""Helpers for building small test tables and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktake.files import Folder
from stocktake.plain_sql import load_plain_sql
from stocktake.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dictionaries from space-separated column names and tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def normalize_title(discovery: Mapping) -> str:
    return (discovery["name"] or "").strip(" ").lower()


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every inventory table as Parquet; tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _row_sort_key(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def nulls_last(row: Sequence) -> list[tuple]:
    return [(value is None, value) for value in row]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=nulls_last)


def _values_equal(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (tuple(actual_row), expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_plain_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the query's plain SQL run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_plain_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
        assert_same_rows(df.collect(), expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopped_after(commits: int) -> Iterator[None]:
    """Simulate a failure of the enclosed job right after it has committed `commits` outputs."""
    original_rename = Folder.rename_to
    counter = itertools.count(1)

    def rename_then_fail(staging_dir: Folder, target: Folder) -> None:
        original_rename(staging_dir, target)
        if next(counter) == commits:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(Folder, "rename_to", rename_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
