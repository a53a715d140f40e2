"""Helpers to run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["loyalty_members", "receipts", "report_periods", "period_comparisons", "country_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_match(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False):
    """Spark rows equal the SQL rows as multisets (or in order), floats within tolerance."""
    cols, drows = duck_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), f"{len(srows)} Spark rows vs {len(drows)} SQL rows"
    if not ordered:
        srows.sort(key=_key)
        drows.sort(key=_key)
    bad = [(s, d) for s, d in zip(srows, drows) if not all(_close(a, b, rel, abs_) for a, b in zip(s, d))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
