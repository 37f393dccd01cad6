"""Register the named views used by saved queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from stocktake.sources.inventory import Inventory
from stocktake.sources.views import VIEW_TABLES, VIEWS, register_views


def count_view_rows(tables: Inventory) -> DataFrame:
    """Count the rows in each view, scanning each source table only once."""

    def count_for_table(table: str) -> DataFrame:
        counts = (
            count_if(view.holds()).alias(name)
            for name, view in VIEWS.items()
            if view.table == table
        )
        return (
            getattr(tables, table)
            .agg(*counts)
            .unpivot([], None, "view_name", "row_count")
        )

    return reduce(DataFrame.union, map(count_for_table, VIEW_TABLES))


def inventory_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tables, register all 24 SQL views, and return their row counts."""
    tables = Inventory(spark, data_dir)
    register_views(tables)
    return count_view_rows(tables)


def view_rows(
    spark: SparkSession, data_dir: str, *, view: str = "view_device_v2"
) -> DataFrame:
    """Return all rows of a view as exposed to saved queries."""
    register_views(Inventory(spark, data_dir), [view])
    return spark.table(view)
