"""Row-set comparison of a Spark result with a DuckDB result over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

# Columns holding the time a job ran; they differ between any two runs.
CLOCK_COLUMNS = {"_ingest_timestamp", "_ingestion_timestamp", "_refreshed_at"}
TABLES = [
    "state_codes", "storm_details", "quake_polls", "alert_polls", "billing_usage", "billing_jobs",
    "billing_pipelines", "list_prices",
]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, repr(type(v).__name__), repr(_coarse(v))) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str, limit_report: int = 5) -> list[str]:
    """Differences between the two results as readable lines (empty when they agree)."""
    problems = []
    names, d_rows = duckdb_rows(folder, sql)
    s_names = spark_df.columns
    if [n.lower() for n in names] != [n.lower() for n in s_names]:
        problems.append(f"columns differ: spark {s_names} duckdb {names}")
        return problems
    keep = [i for i, n in enumerate(s_names) if n not in CLOCK_COLUMNS]
    s_rows = sorted((tuple(canon(r[i]) for i in keep) for r in spark_df.collect()), key=_sort_key)
    d_rows = sorted((tuple(canon(r[i]) for i in keep) for r in d_rows), key=_sort_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}")
    elif all(_close(a, b) for a, b in zip(s_rows, d_rows)):
        return problems
    s_set, d_set = {}, {}
    for r in s_rows:
        s_set[r] = s_set.get(r, 0) + 1
    for r in d_rows:
        d_set[r] = d_set.get(r, 0) + 1
    only_s = [r for r in s_set if s_set[r] != d_set.get(r, 0)]
    only_d = [r for r in d_set if d_set[r] != s_set.get(r, 0)]
    for r in only_s[:limit_report]:
        problems.append(f"spark has {s_set[r]}x, duckdb {d_set.get(r, 0)}x: {r}")
    for r in only_d[:limit_report]:
        problems.append(f"duckdb has {d_set[r]}x, spark {s_set.get(r, 0)}x: {r}")
    return problems
