"""Metrics and labels derived from device columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

MB_PER_GB = 1024


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def total_cores() -> Column:
    """Multiply the socket count by cores per socket, which defaults to 1 when null."""
    return col("total_cpus") * coalesce("core_per_cpu", lit(1))


def ram_mb() -> Column:
    """Return RAM in megabytes. Values are converted only when the unit is exactly ``GB``."""
    return col("ram") * when(col("ram_size_type") == "GB", MB_PER_GB).otherwise(1)


def hyperthreaded() -> Column:
    """Return ``YES`` for two or more threads per core, and ``NO`` for fewer or null."""
    return when(col("threads_per_core") >= 2, "YES").otherwise("NO")


def os_display_name() -> Column:
    """Return ``<name> - <version>``, omitting a missing version, or null if the name is null."""
    suffix = when(col("os_version") != "", concat(lit(" - "), "os_version")).otherwise(
        ""
    )
    return concat("os_name", suffix)
