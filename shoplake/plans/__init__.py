"""Multi-step jobs that read the input tables and write catalog tables.

``sql/`` holds, for the jobs whose result can be stated exactly in SQL, a reference
query over the same input tables (DuckDB dialect, tables as views under their names).
The test suite runs each against DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference query of job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
