"""Build globally ordered word shingle sets with an adaptive prefix length for each text.

Shingles are ordered by document frequency, the number of distinct texts that contain them. To
compute it, texts are hash-partitioned into blocks. Each block pre-aggregates its shingle counts,
sends one entry per distinct shingle to that shingle's hash bucket, and receives the global totals.
This limits skew: a passage found in a third of all texts costs only one entry per block. Entries
are shuffled as packed arrays and identify a shingle by the 32 hash bits after its bucket bits. A
hash collision inflates a count equally for all texts, so the global order remains consistent.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stocktake.llm.arrays import (
    binary_array,
    chunks,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
)
from stocktake.llm.words import WordSpans, hash_ngrams, non_blank
from stocktake.session import get_shuffle_partitions

# Maximum number of matching prefix shingles that a text can require of a candidate.
MAX_MATCHES = 8

_COUNTS_SCHEMA = "bucket long, sender long, cells binary, counts binary"
_SETS_SCHEMA = "text_key binary, size long, shared array<long>, prefix long, matches long, crowd long"


class _BlockShingleSets(NamedTuple):
    """A block's sorted distinct `shingles`. Text `holder[i]` contains `shingles[member[i]]`."""

    shingles: np.ndarray
    holder: np.ndarray
    member: np.ndarray


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, including duplicates, and the shingle count per text."""
    words = WordSpans(texts, non_blank)
    starts = lengths_to_offsets(words.counts + shingle_size - 1)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return (
        hash_ngrams(padded_hashes, shingle_size)[concat_ranges(starts[:-1], counts)],
        counts,
    )


def _build_block_sets(block: pa.Table, shingle_size: int) -> _BlockShingleSets:
    parts = [
        _hash_shingles(texts, shingle_size)
        for texts in chunks(block["text"].combine_chunks())
    ]
    hashes, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_run_start = run_start_mask(hashes)
    pairs = sorted_distinct(
        (np.cumsum(is_run_start) - 1) << 32 | segment_ids(counts)[order]
    )
    return _BlockShingleSets(hashes[is_run_start], pairs & 0xFFFFFFFF, pairs >> 32)


def _decode_uint32_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(np.uint32), offsets // 4


def _count_local_shingles(
    block: pa.Table, shingle_size: int, bucket_bits: int
) -> pa.Table:
    sets = _build_block_sets(block, shingle_size)
    fingerprints = sets.shingles >> np.uint64(32 - bucket_bits)
    bucket = (fingerprints >> np.uint64(32)).view(np.int64)
    starts = np.flatnonzero(run_start_mask(bucket))
    offsets = np.append(starts, len(bucket))
    return pa.table(
        {
            "bucket": bucket[starts],
            "sender": np.full(len(starts), block["block"][0].as_py()),
            "cells": binary_array(fingerprints.astype(np.uint32), offsets),
            "counts": binary_array(np.bincount(sets.member).astype(np.uint32), offsets),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    (fingerprints, offsets), (counts, _) = _decode_uint32_lists(
        bucket["cells"]
    ), _decode_uint32_lists(bucket["counts"])
    keys = np.sort(fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints)))
    order = keys & 0x7FFFFFFF
    group_ids = np.cumsum(run_start_mask(keys >> 31)) - 1
    totals = np.empty(len(fingerprints), np.uint32)
    totals[order] = np.minimum(np.bincount(group_ids, counts[order]), 0x7FFFFFFF)[
        group_ids
    ]
    source_blocks = bucket.select(["bucket", "sender"])
    return source_blocks.append_column("totals", binary_array(totals, offsets))


def choose_required_matches(
    frequencies: np.ndarray,
    starts: np.ndarray,
    max_misses: np.ndarray,
    min_overlap: np.ndarray,
) -> np.ndarray:
    """Choose how many prefix matches each set requires (Wang, Li and Feng, SIGMOD 2012).

    `frequencies` holds the document frequencies of each set's shared shingles in ascending order,
    beginning at `starts`. A similar set must contain `min_overlap` of these shingles and can lack
    at most `max_misses`, so it contains at least m of the first ``max_misses + m``. If their
    posting lists have L entries, at most L / m candidates remain. Increasing m saves full-set
    verifications but lengthens the prefix to compare against every set that contains one of the
    first ``max_misses + 1`` shingles. Returns the m with the lowest estimated cost.
    """
    posting_offsets = lengths_to_offsets(frequencies - 1)
    matches = np.minimum(np.arange(1, MAX_MATCHES + 1)[:, None], min_overlap)
    num_postings = (
        posting_offsets[starts + max_misses + matches] - posting_offsets[starts]
    )
    costs = num_postings[0] * (max_misses + matches).astype(
        float
    ) + num_postings / matches * (max_misses + min_overlap)
    return costs.argmin(axis=0) + 1


def _build_ordered_sets(
    block: pa.Table, totals: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    sets = _build_block_sets(block, shingle_size)
    num_texts = len(block)
    frequencies = _decode_uint32_lists(totals.sort_by("bucket")["totals"])[0][
        sets.member
    ].astype(np.int64)
    set_sizes = np.bincount(sets.holder, minlength=num_texts)
    min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
    shared_idx = np.flatnonzero(frequencies > 1)
    shared_counts = np.bincount(sets.holder[shared_idx], minlength=num_texts)
    shared_counts[shared_counts < min_overlap] = 0
    shared_idx = shared_idx[shared_counts[sets.holder[shared_idx]] > 0]
    shared_idx = shared_idx[
        np.argsort(
            sets.holder[shared_idx] << 32 | frequencies[shared_idx], kind="stable"
        )
    ]

    frequencies = frequencies[shared_idx]
    offsets = lengths_to_offsets(shared_counts)
    eligible = np.flatnonzero(shared_counts)
    max_misses = (shared_counts - min_overlap)[eligible]
    matches, prefix_lengths, max_prefix_frequency = np.zeros((3, num_texts), np.int64)
    matches[eligible] = choose_required_matches(
        frequencies, offsets[eligible], max_misses, min_overlap[eligible]
    )
    prefix_lengths[eligible] = max_misses + matches[eligible]
    max_prefix_frequency[eligible] = frequencies[offsets[eligible] + max_misses]
    return pa.table(
        {
            "text_key": block["text_key"],
            "size": set_sizes,
            "shared": list_array(
                sets.shingles[sets.member[shared_idx]].view(np.int64), offsets
            ),
            "prefix": prefix_lengths,
            "matches": matches,
            "crowd": max_prefix_frequency,
        }
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["text_key"]
        yield batch.take(pc.index_in(keys.unique(), value_set=keys))


def build_shingle_sets(
    texts: DataFrame,
    total_bytes: int,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int,
) -> DataFrame:
    """Build one shingle set for each distinct `text_key` in `texts` (text_key, text).

    `size` is the size of the full set. Shingles unique to one text cannot be in any intersection,
    so `shared` contains only the others, as 64-bit hashes, rarest first. It is empty if their
    fraction of the set is below `threshold`, as the set then cannot reach that similarity with any
    other. A candidate must contain at least `matches` of the first `prefix` shared shingles.
    `crowd` is the maximum document frequency in the shortest (single-match) prefix.
    """
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(texts.sparkSession)
    )
    bucket_bits = (num_blocks - 1).bit_length()

    def count_block_shingles(block: pa.Table) -> pa.Table:
        return _count_local_shingles(block, shingle_size, bucket_bits)

    def order_block_shingles(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _build_ordered_sets(block, block_totals, shingle_size, threshold)

    by_block = (
        texts.mapInArrow(_deduplicate_within_batches, "text_key binary, text string")
        .withColumn("block", pmod(xxhash64("text_key"), lit(num_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "text_key"])
        .groupBy("block")
    )
    totals = (
        by_block.applyInArrow(count_block_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, "bucket long, sender long, totals binary")
    )
    return by_block.cogroup(totals.groupBy("sender")).applyInArrow(
        order_block_shingles, _SETS_SCHEMA
    )
