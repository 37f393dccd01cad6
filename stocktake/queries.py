"""Registry of the library's queries and jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stocktake import jobs, streaming
from stocktake.plans import (
    capacity,
    costs,
    dependencies,
    estimates,
    history,
    listings,
    models,
    network,
    quality,
    report,
    software,
)

QUERY_MODULES = (
    report,
    jobs,
    streaming,
    capacity,
    costs,
    dependencies,
    network,
    software,
    history,
    quality,
    estimates,
    models,
    listings,
)

# Each query takes a SparkSession and a data directory; some also accept keyword options.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in QUERY_MODULES for name in module.__all__
}
