"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards. When shards are added, the only
rows that move are those assigned to the new shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from stocktake.operators.numbering import add_group_row_numbers

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard in about ln(`num_shards`) jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < num_shards
        keys = keys[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is treated as a regular key.

    Keys are hashed as strings, so widening an integer column does not change shard assignments.
    """
    if not 1 <= num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    column = col(key) if isinstance(key, str) else key
    return arrow_udf(compute_shard_ids, "int").asNondeterministic()(
        xxhash64(column.cast("string"))
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row number per shard, ordered by `key`.

    Rows with equal keys get the same shard and consecutive slots, ordered by `tie_breakers`. Nulls
    sort first. Row numbering within a shard is distributed across tasks. Existing columns are
    preserved unless named `shard` or `slot`. If slots are not needed, use `shard_for_key` to avoid
    the sort.
    """
    sort_columns = [
        col(name).alias(f"order_{i}") for i, name in enumerate([key, *tie_breakers])
    ]
    packed = df.select(
        shard_for_key(key, num_shards).alias("shard"),
        *sort_columns,
        struct("*").alias("row"),
    )
    numbered = add_group_row_numbers(packed, ["shard"], packed.columns[1:-1])
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move on resharding, with their old `shard` and new `grown_shard`."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded.where(col("shard") != col("grown_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory partitioned by `shard`. Large shards span several files."""
    sharded = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(str(path))
