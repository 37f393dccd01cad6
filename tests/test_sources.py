"""Tests for CSV I/O, snapshots, views and the checkpoint directory."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stocktake.files import Folder
from stocktake.session import session_options
from stocktake.sources.csv_files import read_csv, write_csv
from stocktake.sources.inventory import Inventory
from stocktake.sources.schemas import SchemaError
from stocktake.sources.snapshots import write_snapshot
from stocktake.sources.views import VIEWS, register_views
from stocktake.workspace import Scratch, materialize, get_checkpoint_folder
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    sorted_rows,
    table,
    write_tables,
)

RUN_AT = datetime(2025, 7, 1, 2)


def round_trip_csv(df, folder: Path):
    write_csv(df, str(folder / "rows"))
    return read_csv(df.sparkSession, str(folder / "rows"), df.schema)


def text_of(folder) -> str:
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).glob("*.csv"))
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.text('", \t\r\n\\#a\x00\ufeff\U0001f600'), min_size=40
    )
)
@example(
    texts=[
        None,
        "",
        "NULL",
        "\\N",
        " padded ",
        'a,"b"',
        "first,last",
        "\\\\s",
        "x" * 10**6,
    ]
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, texts):
    rows = list(zip(texts, texts[::-1]))
    df = table(spark, "first string, last string", rows).repartition(3)
    assert_same_rows(round_trip_csv(df, tmp_path_factory.mktemp("csv")).collect(), rows)


def test_csv_round_trip_preserves_typed_values(spark, tmp_path):
    rows = [
        (
            datetime(2025, 3, 9, 2, 30, 0, 1),
            date(1582, 10, 10),
            math.inf,
            Decimal("-0.10"),
            True,
        ),
        (
            datetime(1, 1, 1),
            date(9999, 12, 31),
            5e-324,
            Decimal("9999999999999999.99"),
            False,
        ),
        (None, None, math.nan, None, None),
        (None,) * 5,
    ]
    schema = (
        "moment timestamp_ntz, day date, speed double, cost decimal(18,2), flag boolean"
    )
    assert_same_rows(
        round_trip_csv(table(spark, schema, rows), tmp_path).collect(), rows
    )


def test_csv_output_follows_rfc_4180(spark, tmp_path):
    df = table(spark, "a string, b string, c string", [(None, "", 'x,"y"\\')])
    write_csv(df.coalesce(1), str(tmp_path / "rows"))
    assert text_of(tmp_path / "rows") == 'a,b,c\n,"","x,""y""\\"\n'


@pytest.mark.parametrize(
    ("kind", "values"), [("long", [1]), ("string", [" ", "", "NULL", "\\N"])]
)
def test_single_column_csv_preserves_all_rows_and_nulls(spark, tmp_path, kind, values):
    rows = [(value,) for value in (*values, None)]
    assert_same_rows(
        round_trip_csv(table(spark, f"only {kind}", rows), tmp_path).collect(), rows
    )


def test_write_csv_supports_nested_values_and_duplicate_column_names(spark, tmp_path):
    write_csv(
        spark.sql("SELECT array(1, 2) AS a, NULL AS a, 3 AS `b.c`"),
        str(tmp_path / "rows"),
    )
    csv_rows = list(csv.reader(text_of(tmp_path / "rows").splitlines()))
    assert csv_rows == [["a", "a", "b.c"], ["[1,2]", "", "3"]]


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    df = table(spark, "a string, b string", [("1", "2")])
    write_csv(df.select("b", "a"), str(tmp_path / "rows"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "rows"), df.schema).collect()


def test_empty_snapshot_has_header_and_is_never_overwritten(spark, tmp_path):
    df = table(spark, "a long, b long", [(1, 2)])
    path = write_snapshot(df.limit(0), str(tmp_path), "odd [name]", RUN_AT)
    assert Path(path).name == "odd [name]-20250701020000.csv"
    with pytest.raises(FileExistsError):
        write_snapshot(df, str(tmp_path), "odd [name]", RUN_AT)
    assert (
        text_of(path) == "a,b\n" and sorted_rows(read_csv(spark, path, df.schema)) == []
    )


def test_failed_write_leaves_no_snapshot(spark, tmp_path):
    failing_df = spark.range(0, 4, numPartitions=1).withColumn(
        "bad", 1 / (col("id") - 3)
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write_snapshot(failing_df, str(tmp_path), "failing", RUN_AT)
    assert list(tmp_path.iterdir()) == []


def test_views_are_registered_with_view_specific_column_names(spark, odd_dir):
    register_views(Inventory(spark, odd_dir))
    assert len(VIEWS) == 24 and all(map(spark.catalog.tableExists, VIEWS))
    assert spark.sql("SELECT rack_pk, row, name FROM view_rack_v1").count() == 12
    assert "device_fk" not in spark.table("view_mountpoint_v2").columns
    assert (
        "purchaselineitem_fk"
        in spark.table("view_purchaselineitems_to_devices_v1").columns
    )


def test_missing_and_mistyped_columns_raise_schema_error(spark, tmp_path):
    inventory = Inventory(spark, write_tables(tmp_path))
    invalid_table = (
        make_arrow_table("purchases", [])
        .drop_columns("cost")
        .rename_columns({"order_no": "cost"})
    )
    pq.write_table(invalid_table, inventory.path("purchases"))
    with pytest.raises(
        SchemaError, match=r"cost is string, not decimal.*order_no is missing"
    ):
        register_views(inventory)
    with pytest.raises(SchemaError, match="does not exist"):
        Inventory(spark, str(tmp_path / "elsewhere")).check(["devices"])


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_options_are_restored_on_exit(spark):
    options = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    original_values = [spark.conf.get(key, None) for key in options]
    with session_options(spark, options):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [spark.conf.get(key, None) for key in options] == original_values


def test_scratch_tables_are_cleaned_up_after_failure(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_folder(spark))
    original_names = checkpoint_dir.names()
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"), Scratch() as scratch:
        saved_df, metrics = scratch.save_measured(spark.range(3), total=F.sum("id"))
        assert metrics == {"total": 3} and checkpoint_dir.names() != original_names
        scratch.save(saved_df.select(1 / col("id")))
    assert checkpoint_dir.names() == original_names
