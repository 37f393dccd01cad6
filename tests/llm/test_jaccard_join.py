"""Test that near-duplicate groups match brute force without requiring an all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stocktake.llm import jaccard_join
from stocktake.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from stocktake.llm.shingle_sets import MAX_MATCHES, choose_required_matches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    blank_separated,
    make_documents_from_rows,
    documents,
    random_words,
)
from tests.support import sorted_rows


def reference_groups(texts, threshold, length):
    shingle_sets = [
        {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length, 0) + 1)
        }
        - {()}
        for words in map(blank_separated, texts)
    ]
    component_ids, min_similarity = list(range(len(texts))), Fraction(str(threshold))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= min_similarity * len(left | right):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [(i, len(shingle_sets[i]), component_ids[i]) for i in range(len(texts))]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 2)
        )
    return words


@pytest.mark.parametrize(
    "threshold, length, first_pivots", [(0.75, 5, 4), (0.5, 2, 1), (1, 1, 4)]
)
def test_groups_match_brute_force(spark, monkeypatch, threshold, length, first_pivots):
    monkeypatch.setattr(jaccard_join, "_FIRST_PIVOTS", first_pivots)
    monkeypatch.setattr(jaccard_join, "_PIVOT_GROWTH", 6)
    rng = random.Random(length)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a  B", "b a"]
    passage = random_words(rng, 60)
    for size in (3, 6, 12, 30, 60, 200):
        variants = [random_words(rng, size)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 2 + size // 25)
                )
            )
        texts += map(" ".join, variants)
    texts += [
        " ".join(passage + random_words(rng, rng.randint(7, 25))) for _ in range(50)
    ]
    rng.shuffle(texts)
    options = {"threshold": threshold, "shingle_words": length, "block_bytes": 4_000}
    actual = find_near_duplicate_groups(documents(spark, texts, 3), **options)
    assert sorted_rows(actual) == reference_groups(texts, threshold, length)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    texts = [
        make_text("a", 0, 104),
        make_text("a", 0, 79),
        make_text("b", 0, 104),
        make_text("b", 0, 78),
    ]
    texts += [
        make_text("c", 0, 60_000) + " " + make_text(tail, 0, 11_000) for tail in "de"
    ]
    texts += [make_text("f", start, start + 104) for start in range(0, 140, 14)]
    groups = [
        row[2]
        for row in sorted_rows(find_near_duplicate_groups(documents(spark, texts)))
    ]
    assert groups == [0, 0, 2, 3, 4, 5] + [6] * 10


def test_large_group_verifies_few_candidates_per_document(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(candidates, sets):
        candidate_counts.append(candidates.count())
        return original_links(candidates, sets)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rng = random.Random(0)
    original = random_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(2000)] + [
        "a copy"
    ] * 2000
    groups = (
        find_near_duplicate_groups(documents(spark, texts, 4))
        .select("component_id")
        .distinct()
    )
    assert sorted_rows(groups) == [(0,), (2000,)] and sum(candidate_counts) < 12 * 2000


def test_prefix_extension_stops_before_frequent_shingles():
    def required_matches(frequencies):
        ones = np.array([1])
        return choose_required_matches(
            np.array(frequencies), 0 * ones, 2 * ones, 98 * ones
        )[0]

    assert required_matches([2] * 3 + [9000] * 97) == 1
    assert required_matches([2] * 5 + [9000] * 95) == 3
    assert 3 < required_matches([2] * 100) <= MAX_MATCHES


def test_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (5, "x y"),
        (5, "x y"),
        (None, "X y"),
        (7, "x y"),
        (7, "other"),
        (None, "alone"),
    ]
    rows += [(8, None), (9, ""), (9, "")]
    docs = make_documents_from_rows(spark, rows).withColumns(
        {"row_key": lit(1), "size": lit(2)}
    )
    assert sorted_rows(find_near_duplicate_groups(docs), "doc_id", "component_id") == [
        *[(5, 5), (5, 5), (7, 5), (7, 7), (8, 8), (9, 9), (9, 9)],
        *[(None, 5), (None, None)],
    ]
    expected = [(5, "x y"), (7, "other"), (8, None), (9, ""), (None, "alone")]
    assert sorted_rows(drop_near_duplicates(docs)) == [(*row, 1, 2) for row in expected]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
