"""Reference SQL for the jobs whose result a plain SQL query can state.

Each ``<job>.sql`` file beside the job modules computes the same rows as the
job of that name, over the input tables registered as views under their
table names. The files use DuckDB's dialect (``ln``, ``round_even``); the
test suite runs them with DuckDB and compares the results with the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
