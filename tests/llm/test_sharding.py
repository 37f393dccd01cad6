"""Test shard balance, minimal data movement on resharding, and contiguous row numbering."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stocktake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_from_rows, documents
from tests.support import sorted_rows


def reference_shard(key, num_shards):
    shard, next_shard = None, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    assert jump_hash(keys, shards).tolist() == [
        reference_shard(key, shards) for key in keys.tolist()
    ]


def test_resharding_moves_rows_evenly_to_new_shards_only(spark):
    moved_df = find_rows_to_move(spark.range(20_000), 8, 10, key="id")
    counts_by_shard = dict(moved_df.groupBy("grown_shard").count().collect())
    assert counts_by_shard == pytest.approx({8: 2000, 9: 2000}, rel=0.1)


def test_slots_are_contiguous_with_skewed_key(spark, small_partitions):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 100),
        *[(7, "hot")] * 3000,
        (None, "a"),
        (None, "b"),
    ]
    extra_cols = {name: lit("x") for name in ("SHARD", "position", "row", "a.b")}
    sharded_df = assign_shards(
        make_documents_from_rows(spark, rows).withColumns(extra_cols),
        4,
        tie_breakers=["text"],
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "shard",
        "position",
        "row",
        "a.b",
        "slot",
    ]
    actual = sorted_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert Counter(row[2:] for row in actual) == Counter(rows)
    sizes = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (n, slot) for n in range(4) for slot in range(sizes[n])
    ]
    assert len({(row[0], row[2]) for row in actual}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_written_shard_depends_only_on_key_value(spark, tmp_path):
    docs_df = documents(spark, ["text"] * 50)
    path = str(tmp_path / "shards")
    write_shards(docs_df.withColumn("doc_id", col("doc_id").cast("int")), path, 3)
    expected = sorted_rows(assign_shards(docs_df, 3), "doc_id", "shard")
    assert sorted_rows(spark.read.parquet(path), "doc_id", "shard") == expected


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
