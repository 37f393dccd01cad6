"""Test that the FM-index finds every occurrence and that spans cover exactly the matched words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stocktake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from stocktake.llm.fm_index import BOUNDARY, FMIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    collect_sorted,
    make_documents_from_rows,
    documents,
)
from tests.support import sorted_rows, table

BENCHMARK_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(
    st.lists(st.sampled_from([1, 2, 9]), max_size=90), min_size=1, max_size=4
)


@settings(deadline=None)
@given(sequences=SEQUENCES, sample_rate=st.integers(1, 9))
def test_fm_index_matches_linear_scan(sequences, sample_rate):
    text = [symbol for sequence in sequences for symbol in [*sequence, BOUNDARY]]
    patterns = [[1], [9], [1, 1], [2, 1], [1, 2, 9], [1, 1, 1]]
    patterns = [pattern for pattern in patterns if set(pattern) <= set(text)]
    padded = [[BOUNDARY] * (3 - len(pattern)) + pattern for pattern in patterns]
    matches = FMIndex(np.array(text), sample_rate).find(
        np.array(padded, int).reshape(-1, 3)
    )
    assert sorted(zip(*matches)) == [
        (pattern_index, position)
        for pattern_index, pattern in enumerate(patterns)
        for position in range(len(text))
        if text[position : position + len(pattern)] == pattern
    ]


def reference_hits(text, items, window_words):
    words = alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric(item_text)
        size = min(window_words, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words) - size + 1) if size else []:
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 120}])
def test_hits_do_not_depend_on_shard_or_block_size(spark, sizes):
    rng = random.Random(0)

    def random_phrase(length):
        separator = rng.choice([" ", ", ", "\n"])
        return separator.join(rng.choices(["a", "B", "é", "dd", "7"], k=length))

    items = [
        (item_id, random_phrase(rng.randint(3, 7)))
        for item_id in (2, 2, 9, 10, 11, 30, None)
    ]
    items += [items[0], (5, None), (6, "..."), (7, "straße"), (8, "not in any text")]
    texts = [random_phrase(rng.randint(0, 90)) for _ in range(50)] + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    rows = collect_sorted(find_contamination(docs, benchmark, window_words=4, **sizes))
    assert 10 < sum(row.contaminated for row in rows) < 50
    for row, text in zip(rows, texts, strict=True):
        hit_positions, item_ids = reference_hits(text, items, 4)
        words = alphanumeric(text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [
            position for span in row.spans for position in range(*span[:2])
        ] == hit_positions
        assert all(a.end_word < b.first_word for a, b in zip(row.spans, row.spans[1:]))
        for first_word, end_word, first_byte, end_byte in row.spans:
            span_text = text.encode()[first_byte:end_byte].decode()
            assert alphanumeric(span_text) == words[first_word:end_word]


def test_removing_spans_and_dropping_documents_preserve_clean_data(spark):
    long_text = "la " * 300_000
    rows = [
        (1, f"É: One two, three! {long_text}one two three"),
        (2, "one two"),
        (3, "three"),
    ]
    rows += [(3, "three"), (None, None)]
    docs = make_documents_from_rows(spark, rows, 1).withColumns(
        {"found": lit(0), "spans": lit(1)}
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "one two three")])
    clean = [(*row, 0, 1) for row in rows[1:]]
    assert sorted_rows(drop_contaminated(docs, benchmark)) == clean
    assert sorted_rows(remove_contaminated_spans(docs, benchmark)) == [
        (1, f"É: ! {long_text}", 0, 1),
        *clean,
    ]
    assert [
        row.n_hit for row in collect_sorted(find_contamination(docs, benchmark))
    ] == [6, 0, 0, 0, 0]


def test_empty_tables(spark):
    empty_benchmark = table(spark, BENCHMARK_SCHEMA, [])
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    actual = find_contamination(documents(spark, ["a b", None]), empty_benchmark)
    assert sorted_rows(actual, "n_words", "contaminated") == [(0, False), (2, False)]
