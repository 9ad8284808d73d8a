"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file is an independent statement of one query's result over
the raw tables registered as views under their table names.  The test suite runs
them with DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
