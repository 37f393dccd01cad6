"""Test that commits are atomic and idempotent, and merge the same before and after compaction."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stocktake.sources.parted_table import PartitionedTable
from stocktake.sources.stored_table import StoredTable, merge_by_aggregate, upsert_by
from tests.support import sorted_rows, table


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, "key string, value long", rows)


def test_commits_are_idempotent_per_label(spark, pairs, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), pairs().schema)
    assert sorted_rows(stored_table.read()) == []
    for value, label in enumerate(["first", "second", "first"]):
        stored_table.add(pairs(("a", value)), label)
    assert stored_table.labels() == ["first", "second"]
    assert sorted_rows(stored_table.read()) == [("a", 0), ("a", 1)]


def test_failed_commit_leaves_table_unchanged(spark, pairs, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(pairs(("a", 1)), "good")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        stored_table.replace(
            stored_table.read().withColumn("value", 1 / (col("value") - 1)), "bad"
        )
    # Simulate an orphaned staging directory left by a killed process.
    (tmp_path / "_staging-0" / "commit").mkdir(parents=True)
    assert stored_table.labels() == ["good"] and sorted_rows(stored_table.read()) == [
        ("a", 1)
    ]


def test_upsert_replaces_all_rows_for_matching_keys(spark, pairs, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), merge=upsert_by("key"))
    stored_table.add(pairs(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    stored_table.add(pairs(("a", 3), (None, 2), (None, 3)))
    stored_table.add(pairs((None, 4), ("c", 1)))
    assert sorted_rows(stored_table.read()) == [("a", 3), ("b", 1), ("c", 1), (None, 4)]


def test_accumulated_commits_are_compacted(spark, pairs, tmp_path):
    sum_by_key = merge_by_aggregate(
        lambda df: df.groupBy("key").agg(F.sum("value").alias("value"))
    )
    stored_table = StoredTable(spark, str(tmp_path), merge=sum_by_key, max_parts=2)
    for batch_id in range(1, 6):
        stored_table.add(pairs(("a", 1)), f"batch-{batch_id}")
        stored_table.add(pairs(("a", 1)), "batch-1")
        result_df = stored_table.read()
        assert sorted_rows(result_df) == [("a", batch_id)]
        assert len({file.split("/")[-2] for file in result_df.inputFiles()}) <= 2


def test_deleting_superseded_files_preserves_commit_labels(spark, pairs, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.add(pairs(("a", 1)), "first")
    stored_table.add(pairs(("b", 1)), "second")
    stored_table.compact()
    assert len(stored_table.superseded()) == 2
    for folder in stored_table.superseded():
        for file in Path(folder).iterdir():
            file.unlink()
    stored_table.add(pairs(("a", 1)), "first")
    assert sorted_rows(stored_table.read()) == [("a", 1), ("b", 1)]


def test_hot_partition_is_compacted_without_rewriting_others(spark, pairs, tmp_path):
    partitioned = PartitionedTable(
        spark, str(tmp_path), pairs().schema, col("key"), max_commits=3
    )
    partitioned.add(pairs(("quiet", 0), (None, 0)), "start")
    initial_files = set(partitioned.read().inputFiles())
    for batch_id in range(9):
        partitioned.add(pairs(("busy", batch_id)), f"batch-{batch_id}")
        assert len(partitioned.read(["busy"]).inputFiles()) <= 3
    partitioned.add(pairs(("busy", 0)), "batch-0")
    assert sorted_rows(partitioned.read()) == [
        *(("busy", n) for n in range(9)),
        ("quiet", 0),
        (None, 0),
    ]
    assert initial_files < set(partitioned.read().inputFiles())
    assert sorted_rows(
        partitioned.read(partitioned.parts_of(pairs((None, 5), ("new", 5))))
    ) == [(None, 0)]
