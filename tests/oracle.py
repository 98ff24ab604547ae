"""Compare a Spark result with SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return json.dumps(v, sort_keys=True)
    if isinstance(v, list):
        return json.dumps([_norm(x) for x in v], default=str)
    return v


def _canon(v):
    """JSON value with numbers compared by value (1, 1.0 and 1e0 are equal)."""
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    d = Decimal(str(v)).normalize()
    return f"#num:{d:f}"


def _json(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        v = bytes(v).decode("utf-8")
    return json.dumps(_canon(json.loads(v, parse_float=Decimal)), sort_keys=True)


def _row(r, cols, json_cols):
    return tuple(_json(v) if c in json_cols else _norm(v) for c, v in zip(cols, r))


def rows_of(df: DataFrame, json_cols=()) -> list[tuple]:
    return [_row(r, df.columns, json_cols) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str, json_cols=()) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [_row(r, cols, json_cols) for r in rel.fetchall()]


def _short(diff: Counter) -> str:
    return repr(list(diff.items())[:3])[:600]


def assert_same(df: DataFrame, tables_dir: str, sql: str, json_cols=()) -> None:
    cols, expected = sql_rows(tables_dir, sql, json_cols)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df, json_cols)
    diff_missing = Counter(expected) - Counter(got)
    diff_extra = Counter(got) - Counter(expected)
    assert not diff_missing and not diff_extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {_short(diff_missing)}; extra {_short(diff_extra)}"
    )
