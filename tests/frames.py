"""Helpers that compare a Spark result with rows from DuckDB or a brute-force model."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("ledger_entries", "budget_lines", "sheet_cells", "workbook_files", "entities", "account_roles",
          "orders", "customer", "nation", "region", "lineitem")


def data_dir(name: str) -> str:
    """Folder of one test data size (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected_cols, expected_rows, label=""):
    """Same columns, and the same multiset of rows (doubles to 9 significant digits)."""
    assert spark_df.columns == list(expected_cols), f"{label}: columns {spark_df.columns} != {expected_cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{label}: {len(got)} rows != {len(want)} expected"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{label}: {len(mismatches)} rows differ, first: {mismatches[:3]}"
