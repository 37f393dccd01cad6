"""Text normalization for matching inconsistently formatted names from users and scanners."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Return null for null input."""
    return trim(text) != ""
