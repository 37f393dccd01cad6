"""Tests for saved SQL: dialect support, view resolution and read-only enforcement."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from stocktake.jobs.derived_views import build_derived_views
from stocktake.jobs.exports import export_saved_query
from stocktake.jobs.saved_sql import SavedQueryError, run_sql
from stocktake.session import as_active
from stocktake.sources.csv_files import read_csv
from stocktake.sources.inventory import Inventory
from tests.support import (
    assert_matches_plain_sql,
    make_records,
    sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("position(':' IN 'C:')", 2),
        ("host('fd00::1/64')", "fd00::1"),
        ("address_text('10.0.0.1')", "10.0.0.1/32"),
        ("7::string", "7"),
        ("7 div 2", 3),
        (r"length(r'\\')", 2),
        (r"length('\\')", 1),
        (
            "(SELECT string_agg(x, ' | ') FROM VALUES ('a'), (NULL), ('a') AS t (x))",
            "a | a",
        ),
    ],
)
def test_dialect_evaluates_expression(spark, empty_dir, expression, expected):
    result_df = run_sql(Inventory(spark, empty_dir), f'SELECT {expression} "The Value"')
    assert result_df.columns == ["The Value"] and sorted_rows(result_df) == [
        (expected,)
    ]


def test_dialect_applies_across_sessions_and_threads(spark, empty_dir):
    def run_query(session):
        return (
            run_sql(Inventory(session, empty_dir), 'SELECT 1 "The Value"')
            .first()
            .asDict()
        )

    with as_active(spark):
        other_session = spark.newSession()
    assert run_query(other_session) == {"The Value": 1}
    with ThreadPoolExecutor() as pool:
        assert pool.submit(run_query, spark).result() == {"The Value": 1}


def test_stale_view_from_another_inventory_is_not_reused(spark, odd_dir, tmp_path):
    sql = "SELECT * FROM view_device_v2"
    run_sql(Inventory(spark, odd_dir), sql)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(Inventory(spark, str(tmp_path)), sql)


@pytest.mark.parametrize(
    "command",
    [
        "INSERT OVERWRITE DIRECTORY '{path}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{path}' USING parquet TABLE one",
        "FROM kept INSERT OVERWRITE DIRECTORY '{path}' USING parquet SELECT id",
        "/* SELECT */ CREATE TABLE made USING parquet LOCATION '{path}' AS SELECT 1",
        "DROP VIEW kept",
        "SET spark.sql.shuffle.partitions = 3",
        "EXECUTE IMMEDIATE 'DROP VIEW kept'",
        "BEGIN DROP VIEW kept; END",
    ],
)
def test_command_is_rejected_without_side_effects(spark, empty_dir, tmp_path, command):
    spark.range(1).createOrReplaceTempView("kept")
    with pytest.raises(SavedQueryError, match="command"):
        run_sql(Inventory(spark, empty_dir), command.format(path=tmp_path / "written"))
    assert spark.catalog.tableExists("kept") and not any(tmp_path.iterdir())


def test_view_names_in_comments_and_literals_are_not_resolved(spark, tmp_path):
    sql = (
        "-- from device_report\nSELECT '; drop ip_dns_summary' AS cpu_parts; -- the end"
    )
    assert sorted_rows(run_sql(Inventory(spark, str(tmp_path)), sql)) == [
        ("; drop ip_dns_summary",)
    ]


def test_views_resolve_in_subqueries_and_case_insensitively(spark, tmp_path):
    inventory = Inventory(spark, write_tables(tmp_path, devices=[{"device_pk": 7}]))
    sql = """
        WITH counted AS (SELECT * FROM "Discovery_Counts")
        SELECT (SELECT max(device_pk) FROM COMPUTE_PROFILE)
        FROM counted WHERE device_pk IN (SELECT device_pk FROM `os_lifecycle`)
    """
    assert sorted_rows(run_sql(inventory, sql)) == [(7,)]


def test_derived_views_match_reference_sql(spark, odd_dir):
    inventory = Inventory(spark, odd_dir)
    for name in build_derived_views(inventory):
        assert_matches_plain_sql(
            run_sql(inventory, f"SELECT * FROM {name}"), name, odd_dir
        )


def test_windows_storage_view_reports_remote_storage(spark, tmp_path):
    share = "\\\\files\\team"
    mounts = make_records(
        "mountpoint_pk mountpoint label fstype_name capacity free_capacity",
        (1, "C:\\", "C:\\", "NTFS", 10240, 1024),
        (2, share, share, "cifs", 2560, 511),
    )
    links = make_records(
        "device_fk resource_fk relation", (1, 1, "MountPoint"), (1, 2, "mountpoint")
    )
    inventory = Inventory(
        spark, write_tables(tmp_path, mountpoints=mounts, device_resources=links)
    )
    sql = "SELECT local_size_gb, remote_size_gb, remote_free_gb FROM windows_storage"
    assert sorted_rows(run_sql(inventory, sql)) == [(10, 3, 0)]
    assert sorted_rows(run_sql(inventory, sql, truncate_each=True)) == [(10, 2, 0)]


def test_single_column_export_distinguishes_null_from_empty_string(spark, tmp_path):
    names = ["", "NULL", None]
    devices = make_records("device_pk name", *enumerate(names))
    settings = {
        "data_path": write_tables(tmp_path, devices=devices),
        "output_path": str(tmp_path),
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    (tmp_path / "names.sql").write_text("SELECT name FROM view_device_v2")
    export = export_saved_query(
        spark, tmp_path / "settings.json", tmp_path / "names.sql", datetime(2025, 7, 1)
    )
    assert sorted_rows(read_csv(spark, export.path, export.schema)) == [
        (name,) for name in names
    ]
