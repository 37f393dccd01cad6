"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Both models are stored in a single key-to-weight table, and a text's scores are sums over its keys.
The table grows with the corpus, so only a bounded number of the most frequent keys are broadcast
and summed map-side. The remaining keys, which are too rare to cause skew, are looked up by a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from stocktake.llm.arrays import (
    chunks,
    batch_by_size,
    list_array,
    run_start_mask,
    struct_array,
)
from stocktake.llm.columns import chunked_udf, text_or_empty
from stocktake.llm.context_tree import MAX_DEPTH, compute_ngram_probabilities
from stocktake.llm.words import WordSpans, non_blank
from stocktake.operators.joins import skew_join
from stocktake.workspace import Scratch, materialize

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_BOUNDARY = 0xFF

# An n-gram's key is its packed bytes. Word keys are negative: a hash, or this end-of-text sentinel.
_END_OF_TEXT = -1

_SUM_CHUNK_SIZE = 1_500_000


def _ngram_keys(words: WordSpans, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-text marker, and the per-text offsets."""
    offsets = words.text_offsets
    padded = np.concatenate([np.zeros(7, np.uint8), words.data])
    padded[offsets[1:] + 6] = _BOUNDARY
    ngrams = np.ndarray(len(words.data), ">i8", padded, strides=(1,)).astype(np.int64)
    ngram_mask = (1 << 8 * (depth + 1)) - 1
    ngrams &= ngram_mask
    for pos in range(depth):
        padding_mask = ngram_mask & ~((1 << 8 * (pos + 1)) - 1)
        ngrams[offsets[:-1][np.diff(offsets) > pos] + pos] |= padding_mask
    return ngrams, offsets


def _word_keys(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    keys = (words.hashes() | np.uint64(1 << 63)).view(np.int64)
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(keys, words.offsets[1:], _END_OF_TEXT), offsets


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count each key in the training set. N-grams seen only in held-out texts get a count of 0."""

    def count_unique(keys: np.ndarray, weight: int) -> tuple[np.ndarray, np.ndarray]:
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys))
        return keys[starts], np.diff(starts, append=len(keys)) * weight

    def count_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for chunk in chunks(batch["text"].filter(pc.invert(batch["held_out"]))):
                words = WordSpans(chunk, non_blank)
                yield count_unique(_ngram_keys(words, depth)[0], 1)
                yield count_unique(_word_keys(words)[0], 1)
            for chunk in chunks(batch["text"].filter(batch["held_out"])):
                yield count_unique(
                    _ngram_keys(WordSpans(chunk, non_blank), depth)[0], 0
                )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in batch_by_size(
            count_per_chunk(batches), lambda pair: len(pair[0]), _SUM_CHUNK_SIZE
        ):
            keys, counts = map(np.concatenate, zip(*buffered))
            order = np.argsort(keys)
            starts = np.flatnonzero(run_start_mask(keys[order]))
            totals = np.add.reduceat(counts[order], starts)
            yield pa.record_batch({"key": keys[order[starts]], "count": totals})

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_keys, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _find_frequency_threshold(counts: DataFrame, max_keys: int) -> int:
    """Return the lowest count threshold (0 or a power of two) met by at most `max_keys` keys."""
    bit_length = when(col("count") > 0, length(F.bin("count"))).otherwise(0)
    total_keys = 0
    for n_bits, n_keys in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_keys += n_keys
        if total_keys > max_keys:
            return 1 << n_bits
    return 0


def _sum_frequent_weights(frequent_weights: DataFrame, depth: int) -> Column:
    """Return the key count, total frequent-key weight and rare keys of a text's `grams` and `words`."""
    table = frequent_weights.select("key", "weight").toArrow()
    broadcast_weights = frequent_weights.sparkSession.sparkContext.broadcast(
        (pd.Index(table["key"].to_numpy()), np.append(table["weight"].to_numpy(), 0.0))
    )

    def lookup_weights(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
        index, weights = broadcast_weights.value
        positions = index.get_indexer(keys)
        missing = np.flatnonzero(positions < 0)
        return struct_array(
            n_keys=np.diff(offsets),
            weight=np.add.reduceat(weights[positions], offsets[:-1]),
            rare=list_array(keys[missing], np.searchsorted(missing, offsets)),
        )

    def sum_frequent_keys(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts, non_blank)
        return struct_array(
            grams=lookup_weights(*_ngram_keys(words, depth)),
            words=lookup_weights(*_word_keys(words)),
        )

    sums_type = "struct<n_keys: long, weight: double, rare: array<long>>"
    return chunked_udf(sum_frequent_keys, f"grams {sums_type}, words {sums_type}")(
        "text"
    )


def _sum_rare_weights(partial_sums: DataFrame, rare_weights: DataFrame) -> DataFrame:
    keys = partial_sums.select(
        "row", explode(concat("grams.rare", "words.rare")).alias("key")
    )
    is_word = col("key") < 0
    return (
        skew_join(keys, rare_weights.select("key", "weight"), "key")
        .groupBy("row")
        .agg(
            F.sum(when(~is_word, col("weight"))).alias("rare_grams"),
            F.sum(when(is_word, col("weight"))).alias("rare_words"),
            count_if(is_word).alias("rare_known"),
        )
    )


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, broadcast_keys: int = 1_500_000
) -> DataFrame:
    """Train on the rows of `docs` (doc_id, text) that are not `held_out`, then score every row.

    Both models lowercase A-Z. `score` is the log10 probability of a text's bytes and end-of-text
    marker under context-tree weighting with contexts of up to `depth` bytes. `bits_per_byte` is the
    equivalent code length, counting the marker as a byte; lower means more similar to the corpus.

    `base_score` is the log10 probability under a unigram model with add-one smoothing. `n_tokens`
    counts the words, split on ASCII whitespace, plus one end-of-text token. `n_known` counts those
    seen in training, and `train_tokens` is the total number of training tokens. `broadcast_keys`
    limits memory use and does not affect the result.

    A null text is treated as empty, and a null `held_out` as false. Each input row produces one
    output row, with or without an id, and training rows are not deduplicated. Other columns are
    ignored. If the training set is empty, all bytes are equally likely.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie from 0 to {MAX_DEPTH}")
    held_out = coalesce(held_out, lit(False))
    texts = docs.select(
        "doc_id", held_out.alias("held_out"), text_or_empty().alias("text")
    )
    is_word = col("key") < 0
    with Scratch() as scratch:
        counts, train_stats = scratch.save_measured(
            _count_keys(texts, depth),
            tokens=coalesce(F.sum(when(is_word, col("count"))), lit(0)),
            distinct=count_if(is_word),
        )
        ngram_weights = compute_ngram_probabilities(
            counts.where(~is_word).toDF("gram", "count"), depth, scratch
        )
        word_weights = counts.where(is_word).withColumn(
            "weight", log10(col("count") + 1)
        )
        model = word_weights.union(scratch.save(ngram_weights))

        is_frequent = col("count") >= _find_frequency_threshold(counts, broadcast_keys)
        with_sums = texts.withColumn(
            "sums", _sum_frequent_weights(model.where(is_frequent), depth)
        )
        row_id = monotonically_increasing_id().alias("row")
        sums_df = scratch.save(with_sums.select(row_id, "doc_id", "held_out", "sums.*"))

        log_normalizer = math.log10(train_stats["tokens"] + train_stats["distinct"] + 1)
        scores = sums_df.join(
            _sum_rare_weights(sums_df, model.where(~is_frequent)), "row", "left"
        ).selectExpr(
            "doc_id",
            "held_out",
            "words.n_keys AS n_tokens",
            "n_tokens - size(words.rare) + coalesce(rare_known, 0) AS n_known",
            f"{train_stats['tokens']}L AS train_tokens",
            f"words.weight + coalesce(rare_words, 0) - n_tokens * {log_normalizer}D AS base_score",
            "grams.weight + coalesce(rare_grams, 0) AS score",
            "-score * log2(10) / grams.n_keys AS bits_per_byte",
        )
        return materialize(scores)
