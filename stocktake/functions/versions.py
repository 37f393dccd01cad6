"""Validate and sort software versions with one to four dot-separated numeric components."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, split_part

_MAX_COMPONENTS = 4
_MAX_DIGITS = 9
_COMPONENT_PATTERN = f"[0-9]{{1,{_MAX_DIGITS}}}"

# Upper bound on equivalent version strings: each component is absent or zero-padded to 1-9 digits.
MAX_EQUIVALENT_VERSIONS = (_MAX_DIGITS + 1) ** _MAX_COMPONENTS


def is_numeric_version(version: Column) -> Column:
    """Check whether a version is numerically sortable; ``2.1-rc1`` and empty strings are not."""
    return version.rlike(
        rf"\A{_COMPONENT_PATTERN}(?:\.{_COMPONENT_PATTERN}){{0,{_MAX_COMPONENTS - 1}}}\z"
    )


def version_sort_key(version: Column) -> Column:
    """Return a zero-padded string sort key, so that 1.10 sorts after 1.9 and 1.2 equals 1.2.0."""
    parts = (split_part(version, lit("."), lit(i + 1)) for i in range(_MAX_COMPONENTS))
    return concat(*(lpad(part, _MAX_DIGITS, "0") for part in parts))
