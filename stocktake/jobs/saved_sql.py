"""Run saved SQL files against the inventory."""

import re
from functools import partial
from importlib import resources
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from stocktake.files import read_text
from stocktake.jobs.derived_views import build_derived_views
from stocktake.session import as_active, session_options, run_concurrently
from stocktake.sources.inventory import Inventory
from stocktake.sources.schemas import TABLE_SCHEMAS
from stocktake.sources.views import VIEWS, register_views

# As in ANSI SQL, double quotes delimit identifiers such as "Total Cores", not string literals.
_SQL_OPTIONS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

# A statement may end with a semicolon, but the query grammar does not accept one.
_TERMINATOR_PATTERN = re.compile(r";(?:[\s;]|--[^\n]*|/\*.*?\*/)*+\Z", re.DOTALL)

# Network address SQL UDFs available to saved queries, keyed by function name.
_ADDRESS_FUNCTIONS = {
    "host": "substring_index(address, '/', 1)",
    "address_text": (
        "address || CASE WHEN contains(address, '/') THEN ''"
        " WHEN contains(address, ':') THEN '/128' ELSE '/32' END"
    ),
}


class SavedQueryError(ValueError):
    """Raised when a saved query's path is invalid or its SQL is not a read-only query."""


def read_saved_query(spark: SparkSession, path: str | Path) -> str:
    """Return the contents of a ``.sql`` file."""
    if Path(path).suffix != ".sql":
        raise SavedQueryError(f"saved query '{path}' does not end in .sql")
    try:
        return read_text(spark, path)
    except FileNotFoundError as error:
        raise SavedQueryError(f"saved query '{path}' does not exist") from error
    except IsADirectoryError as error:
        raise SavedQueryError(f"saved query '{path}' is not a file") from error


def read_bundled_query(name: str) -> str:
    """Return the SQL of a saved query bundled with the library."""
    file = resources.files(__package__) / "saved_queries" / f"{name}.sql"
    return file.read_text(encoding="utf-8")


def _parses_as_query(parser: JavaObject, sql_text: str) -> bool:
    try:
        parser.parseQuery(sql_text)
    except ParseException:
        return False
    return True


def _get_referenced_relations(spark: SparkSession, sql_text: str) -> set[str]:
    """Return the relation names that Spark's parser finds in a query, without executing it."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan_tree = parser.parsePlan(sql_text).treeString()
    if not any(
        _parses_as_query(parser, candidate)
        for candidate in (sql_text, _TERMINATOR_PATTERN.sub("", sql_text))
    ):
        raise SavedQueryError("a saved query may only read, but this one is a command")
    return {
        name.lower()
        for name in re.findall(r"(?m)^[ :+-]*'UnresolvedRelation \[(\w+)]", plan_tree)
    }


def _register_views(inventory: Inventory, names: set[str], truncate_each: bool) -> None:
    """Register a temp view for each name that refers to a table, view or derived view."""
    spark = inventory.spark
    stored_tables = inventory.stored_tables()
    available = {
        *stored_tables,
        *(name for name, view in VIEWS.items() if view.table in stored_tables),
    }
    # A relation missing from this inventory must not resolve to a previously registered view.
    for name in names & ({*TABLE_SCHEMAS, *VIEWS} - available):
        spark.catalog.dropTempView(name)
    register_views(inventory, names & available)

    def register_derived_view(name: str) -> None:
        build, inputs = derived_views[name]
        build(*(getattr(inventory, table) for table in inputs)).createOrReplaceTempView(
            name
        )

    derived_views = build_derived_views(inventory, truncate_each)
    required_views = names & derived_views.keys()
    inventory.check(
        sorted(
            {table for name in required_views for table in derived_views[name].tables}
        )
    )
    run_concurrently(
        spark, *(partial(register_derived_view, name) for name in required_views)
    )


def run_sql(
    inventory: Inventory, sql_text: str, truncate_each: bool = False
) -> DataFrame:
    """Run an unmodified Spark SQL query against the inventory's tables and views.

    Commands such as INSERT, DROP or SET are rejected before any side effects occur. Opening a
    table lists all of its files, so only the tables that the query references are opened.
    """
    spark = inventory.spark
    # The parser takes its dialect from the thread's active session, not the session that owns it.
    with as_active(spark), session_options(spark, _SQL_OPTIONS):
        relation_names = _get_referenced_relations(spark, sql_text)
    _register_views(inventory, relation_names, truncate_each)
    for name in _ADDRESS_FUNCTIONS.keys() & re.findall(r"\w+", sql_text.lower()):
        body = _ADDRESS_FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(address STRING) RETURN {body}"
        )
    with session_options(spark, _SQL_OPTIONS):
        return spark.sql(sql_text)


def saved_query(
    spark: SparkSession, data_dir: str, *, query: str = "device_addresses"
) -> DataFrame:
    """Run a bundled saved query and return the result without exporting it."""
    return run_sql(Inventory(spark, data_dir), read_bundled_query(query))


def report_part_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's local and remote storage by querying the report's component views."""
    return saved_query(spark, data_dir, query="remote_storage")
