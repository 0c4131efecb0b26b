"""Reference SQL implementations of the jobs, used by the tests to cross-check results.

Each job's query is stored next to its code as ``<job>.sql``. Queries run on DuckDB against views named after the
tables, use the default parameters, and prefer readability to scalability. The shared definitions in
``plans/terms.sql`` are prepended to each query.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_DEFINITIONS_PATH = _PACKAGE / "plans" / "terms.sql"


def with_shared_definitions(query: str) -> str:
    """Wrap the query so that the shared definitions are in scope."""
    return f"{_SHARED_DEFINITIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def plain_sql() -> dict[str, str]:
    """Return the complete reference query for each job, keyed by job name."""
    sql_paths = [
        path
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path != _SHARED_DEFINITIONS_PATH
    ]
    return {
        path.stem: with_shared_definitions(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
