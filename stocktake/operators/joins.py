"""Equi-joins that stay parallel when join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named keys so that adaptive query execution can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles
    and the next operator does not rely on the join's partitioning. Joining to an aggregate on the
    same key, or grouping by that key afterwards, prevents this and leaves a hot key in one task.
    Adding a hash of the keys as an extra join key forces dedicated shuffles for the join. Either
    side can still be broadcast if its runtime size is small enough.

    Skew is handled on both sides of an inner join, and on the left side of other joins. With
    `null_safe`, null keys match each other. `where` is an additional join condition.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(
            f"join type must be one of {_SUPPORTED_JOIN_TYPES}, not '{how}'"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in join_keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"key {key} is both {left_types[key]} and {right_types[key]}"
            )

    key_hash = xxhash64(*join_keys)
    right_keys = {key: f"_right_{key}" for key in join_keys}
    equality_op = "<=>" if null_safe else "="
    key_conditions = (
        f"`{key}` {equality_op} `{right_key}`" for key, right_key in right_keys.items()
    )
    condition = expr(" AND ".join(["_hash_left = _hash_right", *key_conditions]))
    joined = left.withColumn("_hash_left", key_hash).join(
        right.withColumn("_hash_right", key_hash).withColumnsRenamed(right_keys),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop("_hash_left", "_hash_right", *right_keys.values())


def _find_childless_parents(
    parents: DataFrame, children: DataFrame, on: str
) -> DataFrame:
    return parents.join(children.select(on).distinct(), on, "left_anti")


def pad_childless_parents(
    children: DataFrame, parents: DataFrame, on: str
) -> DataFrame:
    """Add a null-padded row to `children` per childless parent, so inner joins keep all parents."""
    return children.unionByName(
        _find_childless_parents(parents, children, on), allowMissingColumns=True
    )


def left_join_many(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join `parents` to `children` (one-to-many), handling skew on the right side.

    Spark cannot split the right side of a left outer join, so this unions an inner join with the
    childless parents. `parents` is read twice and should be cheap to compute.
    """
    matched = skew_join(parents, children, on)
    return matched.unionByName(
        _find_childless_parents(parents, children, on), allowMissingColumns=True
    )
