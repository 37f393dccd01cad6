"""Detect and remove benchmark contamination in training text.

Each task processes its documents one shard at a time, building a word-level FM-index and searching
it for the benchmark's n-grams. Words are compared bytewise, and document text is never shuffled.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from stocktake.llm.arrays import (
    group_offsets,
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sorted_distinct,
    struct_array,
)
from stocktake.llm.columns import (
    chunked_udf,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from stocktake.llm.fm_index import BOUNDARY, FMIndex
from stocktake.llm.words import WordSpans, alphanumeric, lookup_vocabulary_ids
from stocktake.workspace import save_step

# Spark regex equivalent of the `alphanumeric` tokenisation rule.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)
_MATCH_RESULT_TYPE = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


def _extract_benchmark_ngrams(benchmark: DataFrame, length: int) -> DataFrame:
    """Return distinct (item_id, phrase) rows, where `phrase` is a space-separated word n-gram."""
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - length + 1, lit(1)))
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )
    ngrams = items.select("item_id", explode(phrases).alias("phrase"))
    return ngrams.where(col("phrase") != "").distinct()


def _encode_patterns(ngrams: pa.Table, length: int) -> dict:
    """Encode n-grams as rows of vocabulary ids, left-padded with -1, and map each to its items."""
    phrases = ngrams["phrase"].combine_chunks().dictionary_encode()
    words = WordSpans(phrases.dictionary, alphanumeric)
    tokens = words.values().dictionary_encode()
    patterns = np.full((len(words.counts), length), -1, np.int32)
    columns = concat_ranges(length - words.counts, words.counts)
    patterns[segment_ids(words.counts), columns] = tokens.indices.to_numpy()

    item_ids = ngrams["item_id"].combine_chunks()
    sorted_ids = item_ids.drop_null().unique().sort()
    pattern_idx = phrases.indices.to_numpy()
    item_idx = lookup_vocabulary_ids(sorted_ids, item_ids)
    with_id = np.flatnonzero(item_idx >= 0)
    with_id = with_id[np.argsort(pattern_idx[with_id])]
    return {
        "vocabulary": tokens.dictionary,
        "patterns": patterns,
        "items": list_array(
            item_idx[with_id], group_offsets(pattern_idx[with_id], len(patterns))
        ),
        "item_ids": sorted_ids,
    }


def _broadcast_pattern_blocks(
    benchmark: DataFrame, length: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the benchmark's n-grams in one or more blocks of up to about `block_bytes` each."""
    ngrams = _extract_benchmark_ngrams(benchmark, length)
    n_bytes = ngrams.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "phrase")))
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    for block_id in range(n_blocks):
        block = ngrams.where(
            pmod(xxhash64("item_id", "phrase"), lit(n_blocks)) == block_id
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _encode_patterns(block.toArrow(), length)
        )


def _merge_spans(text_idx: np.ndarray, spans: np.ndarray, n_texts: int) -> pa.Array:
    """Return each text's spans in sorted order, merging overlapping or adjacent spans.

    `spans` has one row per field and one column per span. `text_idx` maps each span to its text.
    """
    first_keys = (text_idx << 32) + spans[0]
    end_keys = (text_idx << 32) + spans[1]
    order = np.argsort(first_keys)
    prev_max_end = np.concatenate([[-1], np.maximum.accumulate(end_keys[order])])[:-1]
    group_starts = np.flatnonzero(first_keys[order] > prev_max_end)
    first_word, end_word, first_byte, end_byte = spans[:, order]
    merged = struct_array(
        first_word=first_word[group_starts],
        end_word=np.maximum.reduceat(end_word, group_starts),
        first_byte=first_byte[group_starts],
        end_byte=np.maximum.reduceat(end_byte, group_starts),
    )
    return list_array(merged, group_offsets(text_idx[order][group_starts], n_texts))


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    fields = np.array([field.to_numpy() for field in lists.flatten().flatten()])
    return _merge_spans(
        segment_ids(pc.list_value_length(lists).to_numpy()), fields, len(lists)
    )


def _find_occurrences(words: WordSpans, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Index one shard and return the pattern index and starting word position of every match."""
    tokens = words.values().dictionary_encode()
    index = FMIndex(
        np.insert(tokens.indices.to_numpy() + 1, words.offsets[1:], BOUNDARY)
    )

    token_ids = lookup_vocabulary_ids(tokens.dictionary, block["vocabulary"])
    symbols = np.append(np.where(token_ids < 0, -1, token_ids + 1), np.int32(BOUNDARY))[
        block["patterns"]
    ]
    candidates = np.flatnonzero((symbols >= 0).all(axis=1))
    matched_idx, positions = index.find(symbols[candidates])
    boundaries_before = (
        np.searchsorted(lengths_to_offsets(words.counts + 1), positions, "right") - 1
    )
    return candidates[matched_idx], positions - boundaries_before


def _group_item_ids_by_text(
    text_idx: np.ndarray, pattern_idx: np.ndarray, block: dict, n_texts: int
) -> pa.Array:
    text_idx, pattern_idx = np.divmod(
        sorted_distinct((text_idx << 32) + pattern_idx), 1 << 32
    )
    items = block["items"].take(pattern_idx)
    item_text_idx = text_idx[pc.list_parent_indices(items).to_numpy()]
    text_idx, item_idx = np.divmod(
        sorted_distinct((item_text_idx << 32) + items.flatten().to_numpy()), 1 << 32
    )
    return list_array(
        block["item_ids"].take(item_idx), group_offsets(text_idx, n_texts)
    )


def _search_patterns(patterns: Broadcast, shard_bytes: int) -> Column:
    def search_shard(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts, alphanumeric)
        block = patterns.value
        pattern_idx, start = _find_occurrences(words, block)
        end = start + (block["patterns"] >= 0).sum(axis=1)[pattern_idx]
        text_idx = words.text_of(start)
        word_spans = np.array([start, end]) - words.offsets[text_idx]
        byte_spans = (
            np.array([words.starts[start], words.ends[end - 1]])
            - words.text_offsets[text_idx]
        )
        return struct_array(
            n_words=words.counts,
            spans=_merge_spans(
                text_idx, np.vstack([word_spans, byte_spans]), len(texts)
            ),
            item_ids=_group_item_ids_by_text(text_idx, pattern_idx, block, len(texts)),
        )

    return chunked_udf(search_shard, _MATCH_RESULT_TYPE, shard_bytes)(text_or_empty())


def _merge_match_results(left: Column, right: Column) -> Column:
    spans = chunked_udf(_merge_span_lists, _SPANS_TYPE)(
        concat(left["spans"], right["spans"])
    )
    item_ids = sort_array(array_union(left["item_ids"], right["item_ids"]))
    return struct(
        right["n_words"].alias("n_words"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
    )


def _with_match_results(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 32 << 20,
) -> tuple[DataFrame, str]:
    """Return `docs` with an added struct column of match results, and that column's name."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    match_col = unique_column_name(docs, "found")
    latest_col = unique_column_name(docs, "latest")
    blocks = _broadcast_pattern_blocks(benchmark, window_words, block_bytes)
    df = docs.withColumn(match_col, _search_patterns(next(blocks), shard_bytes))
    checkpoint = None
    for block in blocks:
        checkpoint = save_step(df, lit(True), replaces=checkpoint)
        searched = checkpoint.rows.withColumn(
            latest_col, _search_patterns(block, shard_bytes)
        )
        df = searched.withColumn(
            match_col, _merge_match_results(col(match_col), col(latest_col))
        ).drop(latest_col)
    return df, match_col


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Annotate each row with n-gram matches between its full `text` and `benchmark` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    `window_words` (default 10) consecutive words of an item, or the whole item if it is shorter.
    Each index covers about `shard_bytes` of text. N-grams are broadcast in blocks of `block_bytes`;
    a larger benchmark requires additional passes over the documents but gives the same result.

    Adds these columns, replacing any existing columns with the same names:

    - `n_words`: the number of words in the text.
    - `spans`: the merged matches, as half-open ranges of words and of UTF-8 bytes.
    - `n_hit`: the number of words covered by the spans.
    - `item_ids`: the matched item ids, sorted as strings.
    - `contaminated`: whether any match was found.

    Null text in either input is treated as empty. Items with a null id are matched but omitted from
    `item_ids`, and duplicate ids are listed once. All input rows are kept, including duplicates.
    """
    df, match_col = _with_match_results(docs, benchmark, **options)
    matches = col(match_col)
    n_hit = aggregate(
        matches["spans"],
        lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    annotations = matches.withField("n_hit", n_hit).withField("contaminated", n_hit > 0)
    return with_struct_fields(df, annotations).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows that `find_contamination` flags with these options, leaving the rest unchanged."""
    df, match_col = _with_match_results(docs, benchmark, **options)
    return df.where(size(col(match_col)["spans"]) == 0).drop(match_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `text`, keeping all rows.

    Null text stays null. The remaining text is preserved byte for byte and is not searched again.
    """
    df, match_col = _with_match_results(docs, benchmark, **options)
    spans = col(match_col)["spans"]

    def concat_unmatched_text(text_bytes: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end_byte"], lit(0).cast("long")),
            array_append(spans["first_byte"], F.length(text_bytes).cast("long")),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "")

    # Pass the text as a lambda argument so it is encoded once rather than once per gap.
    cleaned_text = transform(array(col("text").cast("binary")), concat_unmatched_text)[
        0
    ]
    text = when(size(spans) > 0, cleaned_text).otherwise(col("text"))
    return df.withColumn("text", text).drop(match_col)
