"""Reference implementations of the queries in plain DuckDB SQL.

Each query expressible in SQL has a ``<function name>.sql`` file next to its code. The SQL uses the
naive form (correlated counts, nested loops, recursion), so comparing results validates the
rewrites that let the Spark plans scale. ``${name}`` in a file inlines another query as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the named query function has a reference SQL file."""
    return name in _find_sql_files()


def load_plain_sql(name: str) -> str:
    """Load the named query's reference SQL, expanded so it refers to the source tables by name."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{load_plain_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
