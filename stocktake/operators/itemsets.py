"""Frequent item pairs and triples, using the Apriori algorithm (Agrawal and Srikant 1994).

Spark's FP-growth has no maximum itemset size, so it enumerates all 2^n subsets when many devices
share an image of n titles. Two counting passes are enough for pairs and triples.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from stocktake.operators.joins import skew_join
from stocktake.workspace import Scratch, materialize

_ITEM_COLUMNS = ("first", "second", "third")

_COMBINATIONS_PER_TASK = 20_000_000
_MAX_TASKS = 100_000

# A basket is large if it alone generates more than this fraction of a task's combinations.
_LARGE_BASKET_SHARE = 0.001


def _explode_next_item(rows: DataFrame, name: str) -> DataFrame:
    """Explode `rest` into column `name`, keeping only the subsequent items in `rest`."""
    exploded = rows.select("*", posexplode("rest").alias("place", name))
    remaining_items = F.slice("rest", col("place") + 2, F.size("rest"))
    return exploded.withColumn("rest", remaining_items).drop("place")


def _filter_by_support(
    combinations: DataFrame, size: int, min_holders: int
) -> DataFrame:
    support_counts = combinations.groupBy(*_ITEM_COLUMNS[:size]).agg(
        F.sum("copies").alias("holders")
    )
    return support_counts.where(col("holders") >= min_holders)


def _with_items_and_lift(
    itemsets: DataFrame, items: DataFrame, num_owners: int
) -> DataFrame:
    """Replace item IDs with a sorted `items` array and add each itemset's `lift`."""

    def compute_support(support_count: Column) -> Column:
        return coalesce(try_divide(support_count, lit(num_owners)), lit(1.0))

    for item_col in _ITEM_COLUMNS:
        item_lookup = items.select(
            col("number").alias(item_col),
            struct("item", "holders").alias(f"{item_col}_item"),
        )
        itemsets = itemsets.join(item_lookup, item_col, "left")
    item_names = array_compact(
        array(*(f"{item_col}_item.item" for item_col in _ITEM_COLUMNS))
    )
    expected_support = math.prod(
        compute_support(col(f"{item_col}_item.holders")) for item_col in _ITEM_COLUMNS
    )
    return itemsets.select(
        sort_array(item_names).alias("items"),
        "holders",
        (compute_support(col("holders")) / expected_support).alias("lift"),
    )


def _estimate_large_basket_cost(size: int) -> Column:
    """Return an upper bound on a basket's `size`-item combinations, or null if it is not large."""
    combinations = F.size("rest").cast("double") ** size / math.factorial(size)
    return when(
        combinations > _COMBINATIONS_PER_TASK * _LARGE_BASKET_SHARE, combinations
    )


def _explode_first_items(baskets: DataFrame, size: int) -> DataFrame:
    """Explode baskets to one row per `first` item, flagging those `large` for this itemset size."""
    return _explode_next_item(
        baskets.withColumn("large", _estimate_large_basket_cost(size).isNotNull()),
        "first",
    )


def _spread(starts: DataFrame, combinations: float | None) -> DataFrame:
    """Repartition large baskets by `first` and `rest` so that each is expanded across many tasks.

    These baskets are small in bytes but expensive to expand, so the partition count is based on
    the estimated `combinations`. This shuffles a basket once per item, so small baskets are not
    repartitioned.
    """
    if combinations is None:
        return starts
    parallelism = starts.sparkSession.sparkContext.defaultParallelism
    required_partitions = min(
        math.ceil(combinations / _COMBINATIONS_PER_TASK), _MAX_TASKS
    )
    repartitioned = starts.where("large").repartition(
        max(parallelism, required_partitions), "first", "rest"
    )
    return repartitioned.unionByName(starts.where("NOT large"))


def _count_combinations(
    baskets: DataFrame, min_holders: int, scratch: Scratch
) -> DataFrame:
    baskets, upper_bounds = scratch.save_measured(
        baskets,
        pairs=F.sum(_estimate_large_basket_cost(2)),
        triples=F.sum(_estimate_large_basket_cost(3)),
    )
    all_pairs = _explode_next_item(
        _spread(_explode_first_items(baskets, 2), upper_bounds["pairs"]), "second"
    )
    frequent_pairs = scratch.save(_filter_by_support(all_pairs, 2, min_holders))

    pairs_by_first = frequent_pairs.groupBy("first").agg(
        collect_list("second").alias("partners")
    )
    pruned = skew_join(
        _explode_first_items(baskets, 3), pairs_by_first, "first"
    ).select(
        "first", "copies", "large", array_intersect("rest", "partners").alias("rest")
    )
    triples = _explode_next_item(
        _explode_next_item(_spread(pruned, upper_bounds["triples"]), "second"), "third"
    )
    return _filter_by_support(triples, 3, min_holders).unionByName(
        frequent_pairs, allowMissingColumns=True
    )


def _candidates(owner_items: DataFrame, min_holders: int) -> DataFrame:
    """Assign an ID (`number`) to each candidate item, using row count as a bound on its support."""
    item_counts = owner_items.groupBy("item").count().where(col("count") >= min_holders)
    return item_counts.select("item", monotonically_increasing_id().alias("number"))


def find_frequent_itemsets(
    rows: DataFrame, owner: str, item: str, min_support: Fraction, min_owners: int
) -> DataFrame:
    """Return frequent sets of two or three `items`, with their support count (`holders`) and `lift`.

    Baskets contain only frequent items. There are at most (mean items per owner / `min_support`)
    of those, so a basket stays small even if its owner has every item. Identical baskets are
    deduplicated and weighted by count, and combinations are aggregated map-side.

    `rows` should be cheap to compute because it is read three times: to count owners, to find
    candidate items, and to group the candidate IDs by owner.
    """
    owner_items = rows.select(col(owner).alias("owner"), col(item).alias("item"))
    num_owners = owner_items.select("owner").distinct().count()
    min_holders = max(min_owners, math.ceil(num_owners * min_support))
    with Scratch() as scratch:
        candidates = scratch.save(_candidates(owner_items, min_holders))
        candidate_baskets = scratch.save(
            skew_join(owner_items, candidates, "item")
            .groupBy("owner")
            .agg(sort_array(collect_set("number")).alias("numbers"))
            .drop("owner")
        )
        frequent_items = scratch.save(
            candidate_baskets.select(explode("numbers").alias("number"))
            .groupBy("number")
            .agg(count("*").alias("holders"))
            .where(col("holders") >= min_holders)
            .join(candidates, "number")
        )
        frequent_ids = frequent_items.agg(collect_list("number")).scalar()
        baskets = (
            candidate_baskets.select(
                array_intersect("numbers", frequent_ids).alias("rest")
            )
            .groupBy("rest")
            .agg(count("*").alias("copies"))
        )
        itemsets = _count_combinations(baskets, min_holders, scratch)
        return materialize(_with_items_and_lift(itemsets, frequent_items, num_owners))
