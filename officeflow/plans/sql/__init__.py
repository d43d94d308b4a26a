"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each ``<query>.sql`` reads the input tables as views under their own names.
The test suite runs them with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
