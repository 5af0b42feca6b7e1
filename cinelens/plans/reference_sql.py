"""Reference SQL for the jobs, for checking them against another engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, over the
tables registered as views under their own names) what the job of that name
returns.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
