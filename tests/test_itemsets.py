"""Test the shuffle behavior of frequent itemset mining and that it does not affect results."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from stocktake import workspace
from stocktake.operators import itemsets
from tests.support import assert_same_rows, get_final_plan, table


@pytest.fixture
def shuffles(monkeypatch):
    """Record the hash exchanges in the plan of every intermediate table the test writes."""
    exchanges, original_write = [], workspace._write

    def write_spy(df):
        plan = get_final_plan(df).splitlines()
        exchanges.extend(line for line in plan if "Exchange hashpartitioning" in line)
        return original_write(df)

    monkeypatch.setattr(workspace, "_write", write_spy)
    return exchanges


def assert_equals_brute_force(spark, rows, min_support_count):
    baskets = {owner: set() for owner, _ in rows}
    for owner, item in rows:
        baskets[owner] |= {item} - {None}
    counts = Counter(
        combination
        for basket in baskets.values()
        for size in (1, 2, 3)
        for combination in itertools.combinations(sorted(basket), size)
    )
    support = {itemset: count / len(baskets) for itemset, count in counts.items()}
    expected = [
        (
            list(itemset),
            count,
            support[itemset] / math.prod(support[(item,)] for item in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= min_support_count
    ]
    memberships = table(spark, "owner long, member string", rows)
    result = itemsets.find_frequent_itemsets(
        memberships, "owner", "member", Fraction(0), min_support_count
    )
    assert_same_rows(result.collect(), expected)


def test_small_baskets_are_expanded_without_shuffle(spark, shuffles):
    assert_equals_brute_force(spark, list(itertools.product(range(6), "abcd")), 5)
    assert shuffles and not any("REPARTITION" in exchange for exchange in shuffles)


def test_combines_counts_from_small_and_large_baskets(spark, shuffles, monkeypatch):
    monkeypatch.setattr(itemsets, "_COMBINATIONS_PER_TASK", 20_000)
    rng = random.Random(2)
    rows = [
        (owner, item)
        for owner in range(80)
        for item in rng.sample("abcdefghij", owner % 11)
    ]
    assert_equals_brute_force(spark, rows, 20)
    assert sum("REPARTITION" in exchange for exchange in shuffles) == 2


def test_items_are_encoded_as_ids_before_shuffle_by_owner(spark, shuffles):
    assert_equals_brute_force(spark, list(itertools.product(range(6), "abcd")), 5)
    (owner_exchange,) = (exchange for exchange in shuffles if "owner#" in exchange)
    assert "item#" not in owner_exchange


def test_infrequent_items_are_pruned_despite_duplicates(spark, monkeypatch):
    baskets = []
    original_count = itemsets._count_combinations

    def count_spy(df, *args):
        baskets.extend((len(row.rest), row.copies) for row in df.collect())
        return original_count(df, *args)

    monkeypatch.setattr(itemsets, "_count_combinations", count_spy)
    rows = [*itertools.product(range(6), "ab"), *[(0, "rare"), (1, "rare")] * 9]
    assert_equals_brute_force(spark, rows, 5)
    assert baskets == [(2, 6)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a"), (1, "b")] * 5,
        [
            *itertools.product([None, 1, 2, 2], [None, "", "a", "b"]),
            (3, None),
            (4, "rare"),
        ],
    ],
    ids=["no rows", "only repeats", "nulls and repeats"],
)
def test_handles_empty_input_nulls_and_duplicates(spark, rows):
    assert_equals_brute_force(spark, rows, 3)
