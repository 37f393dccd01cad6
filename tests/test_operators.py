"""Test the general-purpose operators against brute-force reference implementations."""

import itertools
import math
import random
import re
from collections import Counter
from fractions import Fraction
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from stocktake.operators import itemsets, similarity
from stocktake.operators.itemsets import find_frequent_itemsets
from stocktake.operators.joins import left_join_many, skew_join
from stocktake.operators.lists import aggregate_aligned_lists
from stocktake.operators.numbering import add_group_row_numbers
from stocktake.operators.substrings import candidate_substrings, substring_join
from tests.support import (
    assert_same_rows,
    get_final_plan,
    nulls_last,
    sorted_rows,
    table,
)


@pytest.fixture
def sides(spark):
    left = table(
        spark, "key long, a string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    right = table(
        spark, "key long, b string", [(1, "x"), (1, "y"), (3, "z"), (None, "n")]
    )
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(sides, how):
    left, right = sides
    assert sorted_rows(skew_join(left, right, "key", how)) == sorted_rows(
        left.join(right, "key", how)
    )


def test_null_safe_skew_join_matches_null_keys(sides):
    assert (None, "d", "n") in sorted_rows(skew_join(*sides, "key", null_safe=True))


def test_skew_join_rejects_mismatched_key_types(sides):
    left, right = sides
    with pytest.raises(TypeError, match="bigint"):
        skew_join(left, right.withColumn("key", col("key").cast("int")), "key")


def test_left_join_many_matches_standard_left_join(sides):
    left, right = sides
    assert sorted_rows(left_join_many(left, right, "key")) == sorted_rows(
        left.join(right, "key", "left")
    )


def test_aligned_lists_share_sort_order(spark):
    rows = [(1, "b", "1"), (1, "a", None), (1, "a", "2"), (1, "a", "2"), (1, None, "0")]
    result = aggregate_aligned_lists(
        table(spark, "k long, x string, y string", rows), "k", ["x", "y"], ","
    )
    assert sorted_rows(result) == [(1, "a,a,a,b", "2,2,1,0")]


@pytest.mark.parametrize("distinct", [False, True])
def test_chunking_long_lists_preserves_results(spark, monkeypatch, distinct):
    rng = random.Random(4)
    values = [None, None, "", "\uff5e", "\U0001f600", *map(str, range(9))]
    rows = [(rng.choice([1, 1, None]), *rng.choices(values, k=2)) for _ in range(900)]
    rows += [(2, "few", None), *((3, None, str(number)) for number in range(90))]

    def build_expected_row(key):
        group_rows = [row[1:] for row in rows if row[0] == key]
        ordered = sorted(set(group_rows) if distinct else group_rows, key=nulls_last)
        lists = (
            [value for value in column if value is not None] for column in zip(*ordered)
        )
        return key, *(",".join(entries) if entries else None for entries in lists)

    monkeypatch.setattr("stocktake.operators.lists._PIECE", 40)
    df = table(spark, "k long, x string, y string", rows)
    result = aggregate_aligned_lists(df, "k", ["x", "y"], ",", distinct)
    assert "rangepartitioning" in get_final_plan(result)
    assert sorted_rows(result) == [build_expected_row(key) for key in (1, 2, 3, None)]


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("piece", [8, 1000])
def test_lists_match_with_and_without_duplicate_counting(
    spark, monkeypatch, piece, distinct
):
    monkeypatch.setattr("stocktake.operators.lists._UNCOUNTED_PIECE", piece)
    rows = [
        (1, "b", ""),
        (1, "a", None),
        (1, None, "0"),
        (None, "a", "1"),
        (2, None, None),
    ] * 2
    df = table(spark, "k long, x string, y string", rows + [(3, "c", "3")] * 9)
    counted, uncounted = (
        sorted_rows(
            aggregate_aligned_lists(
                df, "k", ["x", "y"], ",", distinct, few_repeats=few_repeats
            )
        )
        for few_repeats in (False, True)
    )
    assert uncounted == counted
    assert uncounted[0] == ((1, "a,b", ",0") if distinct else (1, "a,a,b,b", ",,0,0"))


def test_list_aggregation_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("stocktake.operators.lists._UNCOUNTED_PIECE", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    df = spark.range(10 * num_partitions).selectExpr("id AS k", "string(id) AS x")
    result = aggregate_aligned_lists(df, "k", ["x"], ",", few_repeats=True)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_final_plan(result)


def test_group_row_numbers_are_consecutive_across_partitions(spark, small_partitions):
    values = random.Random(1).sample(range(10**9), 6000)
    rows = [
        (("hot", "hot", None, f"g{value % 50}")[value % 4], value) for value in values
    ]
    group_sizes = Counter(group for group, _ in rows)
    row_numbers = Counter()
    expected = []
    for group, value in sorted(rows, key=lambda row: -row[1]):
        row_numbers[group] += 1
        expected.append((group, value, row_numbers[group], group_sizes[group]))
    result = add_group_row_numbers(
        table(spark, "team string, v long", rows), ["team"], [desc("v")]
    )
    assert_same_rows(
        sorted_rows(result, "team", "v", "position", "group_size"), expected
    )


EDGE_CASE_CHARS = "10.: a]\\^\n\U0001f600"


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    needles=st.lists(
        st.none() | st.text(EDGE_CASE_CHARS, max_size=7), min_size=8, max_size=30
    ),
    fillers=st.lists(st.text(EDGE_CASE_CHARS, max_size=3), min_size=8, max_size=30),
)
def test_substring_join_matches_nested_loop_join(spark, needles, fillers):
    fragments = [needle or "" for needle in needles] + fillers
    texts = [
        None,
        *("".join(random.Random(n).choices(fragments, k=n % 5)) for n in range(40)),
    ]

    def is_whole_word(needle, text):
        return bool(re.search(f"(?<![a-z0-9.]){re.escape(needle)}(?![a-z0-9.])", text))

    expected = [
        (needle_no, text_no, is_whole_word(needle, text))
        for needle_no, needle in enumerate(needles)
        for text_no, text in enumerate(texts)
        if needle and text and needle in text
    ]
    joined = substring_join(
        table(spark, "needle_no long, needle string", enumerate(needles)),
        "needle",
        table(spark, "text_no long, text string", enumerate(texts)),
        "text",
        word_class="[a-z0-9.]",
    )
    assert sorted_rows(joined, "needle_no", "text_no", "whole") == expected


def test_substring_join_finds_match_at_end_of_long_text(spark):
    needles = table(spark, "needle string", [("10.0.0.1",), ("10.0.0.77",)])
    texts = table(spark, "text string", [("é 10.0.0.2" * 100_000 + "10.0.0.77",)])
    assert sorted_rows(substring_join(needles, "needle", texts, "text")) == [
        ("10.0.0.77",)
    ]


def test_short_needles_do_not_inflate_candidate_count(spark):
    texts = table(
        spark, "text string", [(f"v=spf1 ip4:10.20.30.{n} -all",) for n in range(100)]
    )
    addresses = [("10.20.30.4",), ("10.20.30.40",), ("10.200.30.40",)]
    counts = [
        candidate_substrings(
            texts, "text", table(spark, "needle string", rows), "needle"
        ).count()
        for rows in (addresses, [*addresses, ("0",), ("n/a",)])
    ]
    assert counts[1] == counts[0] + 100


@pytest.mark.parametrize("word_class", [None, "[a-z0-9.]"])
def test_candidates_match_prefix_and_suffix_of_same_length_needles(spark, word_class):
    needles = table(
        spark, "needle string", [("10.0.0.1",), ("10.0.0.25",), ("fd00:1::25",)]
    )
    texts = table(
        spark, "text string", [("10.0.0.15",), ("10.0.12.25",), ("fd00:1::25",)]
    )
    candidates = candidate_substrings(texts, "text", needles, "needle", word_class)
    assert sorted_rows(candidates, "needle") == [("10.0.0.1",), ("fd00:1::25",)]


@pytest.mark.parametrize(
    "needles", [[], [None, ""], [None, "", "1", "1", "é1", "1.1", "1.1.1"]]
)
def test_substring_join_handles_null_empty_and_duplicate_values(spark, needles):
    texts = [None, "", "1", "é1.1.1", "é1.1.1"]
    joined = substring_join(
        table(spark, "needle string", zip(needles)),
        "needle",
        table(spark, "text_no long, text string", enumerate(texts)),
        "text",
    )
    assert sorted_rows(joined, "needle", "text_no") == sorted(
        (needle, text_no)
        for needle in needles
        for text_no, text in enumerate(texts)
        if needle and text and needle in text
    )


def make_membership_df(spark, sets):
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    return table(spark, "owner long, member string", rows * 2)


@pytest.mark.parametrize("limits", [{}, {"_SHARD": 16, "_CROWD": 2, "_TILE": 8}])
def test_similar_sets_have_exact_scores_and_high_recall(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(similarity, name, limit)
    rng = random.Random(5)
    vocabulary = [None, *map(str, range(300))]
    sets = {}
    for cluster in range(25):
        base = rng.sample(vocabulary, 20 if cluster == 1 else rng.randint(4, 40))
        for _ in range(30 if cluster == 1 else 6):
            num_changes = 0 if cluster == 1 else rng.randint(0, 3)
            sets[len(sets) - 9] = {
                *base[num_changes:],
                *rng.sample(vocabulary, num_changes // 2),
            }
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 10
        and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= Fraction(4, 5)
    }
    actual = sorted_rows(
        similarity.find_similar_sets(
            make_membership_df(spark, sets), "owner", ["member"], Fraction(4, 5), 10
        )
    )
    near_duplicates = {pair for pair in expected if pair[3] < 1}
    false_negatives = expected - set(actual)
    assert len(near_duplicates) > 100 and len(expected - near_duplicates) > 435
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert false_negatives <= near_duplicates and len(false_negatives) <= 0.02 * len(
        near_duplicates
    )


def get_pairs_and_candidate_count(spark, sets):
    """Return the pairs with Jaccard similarity >= 0.8 and the number of candidates verified."""
    counts, original_verify = [], similarity._verified

    def verify_spy(candidates, *args):
        counts.append(candidates.count())
        return original_verify(candidates, *args)

    with mock.patch.object(similarity, "_verified", verify_spy):
        result = similarity.find_similar_sets(
            make_membership_df(spark, sets), "owner", ["member"], Fraction(4, 5)
        )
    return sorted_rows(result), sum(counts)


def test_sets_sharing_only_common_items_are_not_compared(spark):
    common_items = [f"core {number}" for number in range(16)]
    sets = {
        owner: {*common_items, *(f"{owner} {n}" for n in range(5))}
        for owner in range(1500)
    }
    sets[-1] = sets[0] - {"0 0"}
    pairs, candidate_count = get_pairs_and_candidate_count(spark, sets)
    assert pairs == [(-1, 0, 20, 20 / 21)] and candidate_count < 2 * len(sets)


def test_overlapping_sets_from_small_vocabulary_avoid_all_pairs_comparison(spark):
    rng = random.Random(7)
    common_items = list(map(str, range(30)))
    optional_items = list(map(str, range(30, 130)))
    sets = {
        owner: {*common_items, *rng.sample(optional_items, 10)} for owner in range(2000)
    }
    expected = {
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b]) >= 36
    }
    pairs, candidate_count = get_pairs_and_candidate_count(spark, sets)
    assert {row[:2] for row in pairs} <= expected and len(pairs) >= 0.98 * len(
        expected
    ) > 30
    assert candidate_count < 0.01 * math.comb(len(sets), 2)


def test_largest_basket_is_expanded_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_COMBINATIONS_PER_TASK", 1000)
    items = [f"item {number}" for number in range(60)]
    baskets = {
        owner: {items[owner % 60], items[(owner + 1) % 60]} for owner in range(240)
    }
    partition_counts = []
    original_spread = itemsets._spread

    def spread_spy(prefixes, combinations):
        repartitioned = original_spread(prefixes, combinations)
        with_partition_id = repartitioned.withColumn("task", spark_partition_id())
        partition_counts.append(
            with_partition_id.where("copies = 1").select("task").distinct().count()
        )
        return repartitioned

    monkeypatch.setattr(itemsets, "_spread", spread_spy)
    memberships = make_membership_df(spark, baskets | {-1: items})
    result = find_frequent_itemsets(memberships, "owner", "member", Fraction(0), 5)
    assert sorted_rows(result, "holders") == [(5,)] * 60 and partition_counts[1] > 15


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(3)
    items = [f"item {number}" for number in range(14)]
    baskets = {
        owner: {
            item for rank, item in enumerate(items) if rng.random() < 1.5 / (rank + 1)
        }
        for owner in range(149)
    }
    baskets[-1] = {*items, *map(str, range(2000))}
    item_counts = Counter(item for basket in baskets.values() for item in basket)
    itemset_counts = Counter(
        combination
        for basket in baskets.values()
        for size in (2, 3)
        for combination in itertools.combinations(sorted(basket & set(items)), size)
    )
    expected = [
        (
            list(itemset),
            count,
            count / 150 / math.prod(item_counts[item] / 150 for item in itemset),
        )
        for itemset, count in itemset_counts.items()
        if count >= 15
    ]
    result = find_frequent_itemsets(
        make_membership_df(spark, baskets), "owner", "member", Fraction(1, 10), 5
    )
    assert any(len(itemset) == 3 for itemset, *_ in expected)
    assert_same_rows(result.collect(), expected)
