"""Reference SQL (DuckDB dialect) that states what the jobs return.

See :mod:`panelstat.sql.reference`: a shared prelude of common table
expressions that re-derive the validated, parsed and conformed tables straight
from the landing tables, and one final SELECT per job.
"""

from __future__ import annotations

from panelstat.sql.reference import PRELUDE, QUERIES


def query_sql(name: str) -> str:
    """Full DuckDB statement for ``name``: the prelude, then its SELECT."""
    body = QUERIES[name].lstrip()
    if body.startswith("WITH "):
        # The query's own common table expressions extend the prelude's list.
        return PRELUDE.rstrip() + ",\n" + body[len("WITH "):]
    return PRELUDE + body


def oracle_queries() -> dict[str, str]:
    """Every job that has reference SQL, by name."""
    return {name: query_sql(name) for name in QUERIES}
