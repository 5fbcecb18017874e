"""Reference SQL statements for validating query results against DuckDB.

Each statement is named after its query and stored in the ``sql`` directory next to the query's
module. Statements are written for clarity, not scale. ``${name}`` is a placeholder for a shared
subquery in ``turnmart/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_sql_statement(query: Callable[..., object]) -> str | None:
    """Return the expanded SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_subqueries(path.read_text()) if path.exists() else None


def expand_subqueries(sql: str) -> str:
    """Recursively replace ``${name}`` placeholders with their shared subqueries."""

    def load_subquery(placeholder: re.Match[str]) -> str:
        return (
            "(\n"
            + expand_subqueries((_SHARED_SQL_DIR / f"{placeholder[1]}.sql").read_text())
            + ")"
        )

    return re.sub(r"\$\{(\w+)\}", load_subquery, sql)
