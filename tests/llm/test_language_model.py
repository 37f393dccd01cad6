"""Test scores against exact context tree weighting (CTW) and unigram reference models."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from stocktake.llm.language_model import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    blank_separated,
    collect_sorted,
    make_documents_from_rows,
    documents,
    ascii_lower,
    random_prose,
)


def bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for position in range(depth, len(data)):
        bits, context = f"{data[position]:08b}", data[position - depth : position][::-1]
        yield from ((bits[:n], context, bits[n]) for n in range(8))


@cache
def weighted(events: tuple) -> Fraction:
    """Compute the CTW probability of (context, bit) events directly from its definition."""
    estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return estimate
    children = (
        weighted(
            tuple((context[1:], bit) for context, bit in events if context[0] == byte)
        )
        for byte in {context[0] for context, _ in events}
    )
    return (estimate + math.prod(children)) / 2


def reference_score(text, train_texts, depth):
    train_events = [event for doc in train_texts for event in bit_contexts(doc, depth)]
    log_prob = 0.0
    for bit_prefix, context, bit in bit_contexts(text, depth):
        events = tuple(event[1:] for event in train_events if event[0] == bit_prefix)
        log_prob += math.log10(weighted((*events, (context, bit))) / weighted(events))
    return log_prob


@pytest.mark.parametrize("depth, broadcast_keys", [(0, 10**6), (2, 0), (4, 12)])
def test_scores_match_ctw_probability_ratios(spark, depth, broadcast_keys):
    train_texts = ["abab abab ABAB", "abc é", "abc é", None, "b\n"]
    texts = [*train_texts, "abab c", "unseen ü", ""]
    held_out = col("doc_id") >= len(train_texts)
    rows = collect_sorted(
        score_texts(documents(spark, texts), held_out, depth, broadcast_keys)
    )
    expected = [reference_score(text, train_texts, depth) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert rows[0].bits_per_byte == pytest.approx(-expected[0] * math.log2(10) / 15)


def test_edge_case_unigram_metrics_and_higher_bits_per_byte_for_noise(spark):
    rng = random.Random(0)
    unseen_text = random_prose(rng, 10)
    rows = [
        (-1, unseen_text),
        (-2, "".join(rng.sample(unseen_text, len(unseen_text)))),
        (None, "no id"),
    ]
    rows += enumerate([*EDGE_CASE_TEXTS, random_prose(rng, 20_000)])
    rows += [(40, "said twice")] * 2
    docs = make_documents_from_rows(spark, rows).withColumns(
        {"held_out": lit("x"), "row": lit(1)}
    )
    scored = collect_sorted(score_texts(docs, col("doc_id") < 0, broadcast_keys=2000))
    assert len(scored) == len(rows)
    assert scored[0].bits_per_byte > 3 * scored[1].bits_per_byte

    tokens = {doc_id: [*blank_separated(text), None] for doc_id, text in rows}
    counts = Counter(token for doc_id, _ in rows[2:] for token in tokens[doc_id])
    denominator = counts.total() + len(counts) + 1
    for row in scored:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in (-1, -2),
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in frequencies)
        )


def test_empty_table_and_empty_training_set(spark):
    assert score_texts(documents(spark, []), lit(False), depth=1).collect() == []
    (row,) = score_texts(documents(spark, ["two words"]), lit(True), depth=1).collect()
    assert row[2:6] == (3, 0, 0, 0.0) and row.bits_per_byte == pytest.approx(8)
