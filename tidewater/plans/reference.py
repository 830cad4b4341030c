"""Reference SQL of the jobs whose result plain SQL can state, for DuckDB over the raw tables.

Each ``sql/<job>.sql`` computes, in the most direct single-machine way,
what the Spark job of the same name computes at scale; tests compare the
two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
