"""Helpers that compare a Spark result with a DuckDB answer over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("txn_feed", "customer_export", "merchant_export", "txn_type_seed")


def duckdb_answer(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    """A value in a form both engines agree on: numbers as rounded floats, times naive UTC."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_cols, spark_result, duck_cols, duck_result, ordered_by=None):
    """Same columns, same multiset of rows; with ``ordered_by`` also the same order of that column."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = [tuple(norm(v) for v in r) for r in spark_result]
    b = [tuple(norm(v) for v in r) for r in duck_result]
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(sa, sb):
        assert x == y, f"\nspark:  {x}\nduckdb: {y}"
    if ordered_by:
        i = list(spark_cols).index(ordered_by)
        assert [r[i] for r in a] == [r[i] for r in b], "order differs"
