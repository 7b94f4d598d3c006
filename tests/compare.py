"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "fleetlens" / "plans" / "sql"
TABLES = ["backup_sets", "backup_media", "database_files", "command_log", "object_stats", "jobs", "job_history",
          "error_log", "message_catalog", "alert_rules", "perf_counters", "session_snapshots",
          "server_principals", "directory_export", "role_members", "table_grants"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits)
    return v


def canon(rows, digits: int = 6):
    out = [tuple(norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           if not isinstance(x, tuple) else (False, "t", str(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def oracle_rows(con, name: str):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    return con.execute(sql).fetchall()


def diff(a, b, limit: int = 5) -> str:
    ca, cb = canon(a), canon(b)
    if ca == cb:
        return ""
    sa, sb = set(ca), set(cb)
    return (f"spark {len(ca)} rows, oracle {len(cb)} rows\n only spark: {sorted(sa - sb, key=str)[:limit]}\n"
            f" only oracle: {sorted(sb - sa, key=str)[:limit]}")
