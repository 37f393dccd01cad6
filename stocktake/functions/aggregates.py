"""Aggregate expressions with consistent empty-group handling and tie-breaking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

MONEY_TOTAL_TYPE = "decimal(28,2)"


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def latest_device_pk() -> Column:
    """Return the `device_pk` with the latest `last_edited` (nulls last, lowest key on ties)."""
    return max_by("device_pk", struct("last_edited", bitwise_not("device_pk")))


def most_frequent(value: Column, occurrences: Column) -> Column:
    """Return the most frequent non-null value (smallest on ties). Expects one row per value."""
    return min_by(value, when(value.isNotNull(), struct(-occurrences, value)))
