"""End-to-end CLI tests, from reading a settings file to writing a snapshot."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stocktake.cli import main
from stocktake.plain_sql import load_plain_sql
from stocktake.plans.report.all_devices import REPORT_HEADERS
from stocktake.queries import QUERIES
from stocktake.sources.csv_files import write_csv
from stocktake.sources.inventory import Inventory
from tests.support import connect_duckdb

RUN_AT_ARGS = ("--run-at", "2025-07-01 02:00:00")


@pytest.fixture
def output(spark, odd_dir, tmp_path, monkeypatch):
    """Return an empty output directory, configured in a settings file in the working directory."""
    monkeypatch.chdir(tmp_path)
    output_dir = tmp_path / "snapshots"
    output_dir.mkdir()
    Path("settings.json").write_text(
        json.dumps({"data_path": odd_dir, "output_path": str(output_dir)})
    )
    return output_dir


def update_settings(**overrides):
    path = Path("settings.json")
    path.write_text(json.dumps(json.loads(path.read_text()) | overrides))


def read_snapshot_records(snapshot_dir: Path) -> list[dict]:
    records = []
    for path in sorted(snapshot_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_report_writes_sorted_timestamped_snapshot(output, capsys):
    previous = output / "all_devices-20250101000000.csv"
    previous.write_text("kept")
    assert main(["report", *RUN_AT_ARGS]) == 0
    snapshot = output / "all_devices-20250701020000.csv"
    assert capsys.readouterr().out == f"{snapshot}\n"
    assert (
        sorted(output.iterdir()) == [previous, snapshot]
        and previous.read_text() == "kept"
    )

    rows = read_snapshot_records(snapshot)
    names = [row["Device_Name"].encode() for row in rows if row["Device_Name"]]
    assert list(rows[0]) == list(REPORT_HEADERS.values()) and names == sorted(names)
    assert (
        main(["report", *RUN_AT_ARGS]) == 1
        and "exists already" in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, "cannot read"),
        ("", "not valid JSON"),
        ("[]", "JSON object"),
        ('{"data_path": "d"}', "lack output_path"),
        ('{"data_path": "d", "output_path": 3}', "'output_path' must be text"),
        (
            '{"data_path": "d", "output_path": "o", "verbos": true}',
            "unknown keys: verbos",
        ),
        (
            '{"data_path": "d", "output_path": "o", "data_format": "xml"}',
            "must be one of",
        ),
        ('{"data_path": "d", "output_path": "/no/such/folder"}', "is not a directory"),
    ],
)
def test_invalid_settings_fail_with_error_message(output, capsys, text, message):
    if text is not None:
        Path("other.json").write_text(text)
    assert main(["report", "--settings", "other.json"]) == 1
    assert message in capsys.readouterr().err


def test_saved_query_can_use_views_tables_and_address_functions(output, odd_rows):
    Path("my-query.sql").write_text("""/* Braces and quotes stay as they are. */
        SELECT count(*) "All Racks", (SELECT count(*) FROM devices) AS devices,
            host('10.0.0.1/8') AS host, address_text('::1') AS address, '{it''s}' AS note
        FROM view_rack_v1;
        """)
    assert main(["query", "my-query.sql", *RUN_AT_ARGS]) == 0
    assert read_snapshot_records(output / "my-query-20250701020000.csv") == [
        {
            "All Racks": "12",
            "devices": str(len(odd_rows["devices"])),
            "host": "10.0.0.1",
            "address": "::1/128",
            "note": "{it's}",
        }
    ]


def test_saved_query_can_reference_report_results(output, odd_dir):
    sql_template = """
        SELECT count(DISTINCT device_pk) AS devices, (SELECT count(*) FROM {}) AS matches
        FROM {} WHERE "In Service"
    """
    query_names = ("ip_dns_matches", "device_report")
    Path("serving.sql").write_text(sql_template.format(*query_names))
    assert main(["query", "serving.sql", *RUN_AT_ARGS]) == 0
    (record,) = read_snapshot_records(output / "serving-20250701020000.csv")
    with connect_duckdb(odd_dir) as connection:
        expected = connection.sql(
            sql_template.format(*(f"({load_plain_sql(name)})" for name in query_names))
        )
        assert [tuple(map(int, record.values()))] == expected.fetchall()


def test_accepts_uris_for_settings_and_query_paths(output, tmp_path, caplog):
    update_settings(verbose=True)
    Path("one.sql").write_text("SELECT 'é' AS a, 2 AS b", encoding="utf-8-sig")
    query_uri, settings_uri = (
        (tmp_path / name).as_uri() for name in ("one.sql", "settings.json")
    )
    assert main(["query", query_uri, "--settings", settings_uri, *RUN_AT_ARGS]) == 0
    assert read_snapshot_records(output / "one-20250701020000.csv") == [
        {"a": "é", "b": "2"}
    ]
    assert f"running {query_uri}" in caplog.text


def test_saved_query_can_read_csv_inventory(spark, output, odd_dir, tmp_path):
    write_csv(Inventory(spark, odd_dir).purchases, str(tmp_path / "purchases.csv"))
    update_settings(data_path=str(tmp_path), data_format="csv")
    Path("codes.sql").write_text(
        "SELECT min(cc_code) a, max(cc_code) b FROM view_purchase_v1"
    )
    assert main(["query", "codes.sql", *RUN_AT_ARGS]) == 0
    assert read_snapshot_records(output / "codes-20250701020000.csv") == [
        {"a": "007", "b": "7"}
    ]


@pytest.mark.parametrize(
    ("path", "message"),
    [
        ("absent.sql", "does not exist"),
        ("file:///no/such/query.sql", "does not exist"),
        ("folder.sql", "is not a file"),
        ("settings.json", "does not end in .sql"),
        ("unknown.sql", "no_such_view"),
        ("failing.sql", "DIVIDE_BY_ZERO"),
    ],
)
def test_invalid_query_reports_error_and_leaves_no_snapshot(
    output, capsys, path, message
):
    Path("folder.sql").mkdir()
    Path("unknown.sql").write_text("SELECT * FROM no_such_view")
    Path("failing.sql").write_text("SELECT 1 / (device_pk - device_pk) FROM devices")
    assert main(["query", path]) == 1
    assert message in capsys.readouterr().err and list(output.iterdir()) == []


def test_run_executes_named_query_with_options(output, odd_dir, odd_rows, capsys):
    command = ["run", "audit_sample", "--data", odd_dir, "--format", "csv"]
    assert (
        main([*command, "--output", str(output / "all"), "--option", "percent=100"])
        == 0
    )
    physical_devices = [row for row in odd_rows["devices"] if row["type"] == "physical"]
    assert len(read_snapshot_records(output / "all")) == len(physical_devices)
    assert main([*command, "--option", "rate=1"]) == 1
    assert "percent, seed" in capsys.readouterr().err


def test_compare_reports_value_level_changes(output):
    old_path = output / "old.csv"
    new_path = output / "new.csv"
    old_path.write_text('device_pk,Size (RU),a.b\n1,2,x\n1,2,y\n2,1,""\n3,1,z\n')
    new_path.write_text("a.b,device_pk,Size (RU)\nx,1,4\ny,1,4\n,2,1\nz,3,1\nz,3,1\n")
    assert (
        main(
            [
                "compare",
                str(old_path),
                str(new_path),
                "--output",
                str(output / "changes"),
            ]
        )
        == 0
    )
    changes = pq.read_table(output / "changes").to_pylist()
    assert sorted(tuple(change.values()) for change in changes) == [
        ("1", "Size (RU)", "2", "removed"),
        ("1", "Size (RU)", "4", "added"),
        ("2", "a.b", "", "removed"),
    ]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
