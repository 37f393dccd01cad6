"""Strict RFC 4180 validation and parsing of individual CSV records.

Spark's `from_csv` silently repairs malformed quoting and does not report whether an empty field
was quoted, so it cannot validate a record or distinguish nulls from empty strings. These patterns
never backtrack, so they run in linear time on very long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted string format for each type.
_TYPE_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "double": r"[0-9]++(?:\.[0-9]++)?",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_well_quoted(record: Column) -> Column:
    """Check whether the string is exactly one record, with quotes only around whole fields."""
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_well_quoted(record), fields)


def unquote_field(raw: Column) -> Column:
    """Unquote a raw field. An empty field becomes null, and ``""`` becomes an empty string."""
    unquoted = replace(substr(raw, lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unquoted).when(raw != "", raw)


def cast_field(text: Column, type_name: str) -> Column:
    """Cast a field to a Spark type. Empty or malformed values of non-string types become null."""
    if type_name == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )
