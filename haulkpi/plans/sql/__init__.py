"""Reference implementations of the queries in DuckDB SQL.

``NAME.sql`` defines the expected result of query ``NAME``, over views named after the input tables.
The statements favour clarity over scalability, and the tests compare the query results to them.

``{{other}}`` inlines another statement from this directory or ``shared`` as a subquery, and
``{{other text}}`` also substitutes ``text`` for its ``$1`` placeholder.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(name: str, argument: str = "") -> str:
    """Load a SQL template, substitute ``argument`` for ``$1`` and expand includes recursively."""
    path = next(_SQL_DIR.rglob(f"{name}.sql"))
    sql = path.read_text(encoding="utf-8").replace("$1", argument)
    return _INCLUDE_PATTERN.sub(lambda match: f"({render_sql(*match.groups())})", sql)
