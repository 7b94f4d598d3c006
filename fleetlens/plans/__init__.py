"""The fleet's jobs, one module per family, and the reference SQL that states their results.

Each ``<name>.sql`` file under ``sql/`` is a DuckDB query over the tables
registered as views under their own names; the tests compare the Spark job
of the same name with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
