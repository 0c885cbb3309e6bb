"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour readability over scalability and share no code with the Spark jobs, so the two
can be validated against each other.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS = _PACKAGE / "plans" / "shared_views.sql"

SQL_FILES = {
    file.stem: file for file in sorted(_PACKAGE.rglob("*.sql")) if file != _SHARED_VIEWS
}


def with_views(query: str) -> str:
    """Prepend the CTEs that `query` needs to run as one statement over the source tables.

    The query may select from the shared views, and from another job's result by that job's name.
    """
    jobs = [name for name in re.findall(r"FROM (\w+)", query) if name in SQL_FILES]
    ctes = [_SHARED_VIEWS.read_text().rstrip()]
    ctes += [f"{name} AS (\n{SQL_FILES[name].read_text()})" for name in jobs]
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def get_job_sql(name: str) -> str:
    """Return the reference SQL query for the job `name`."""
    return with_views(SQL_FILES[name].read_text())
