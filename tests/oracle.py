"""DuckDB over the same Parquet tables, and result comparison helpers."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["quake_feed", "feed_responses", "county_shapes", "feed_checkpoints"]


class Result:
    """Column names and rows of a DuckDB query (NULL stays None, NaN stays NaN)."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def drop(self, columns: list[str]) -> "Result":
        keep = [i for i, c in enumerate(self.columns) if c not in columns]
        return Result([self.columns[i] for i in keep], [tuple(r[i] for i in keep) for r in self.rows])

    def column(self, name: str) -> list:
        i = self.columns.index(name)
        return [r[i] for r in self.rows]


def duck(sql: str, data_dir: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, str) and v.startswith("{"):  # JSON objects are equal in any order of their keys
        try:
            return json.dumps(json.loads(v, parse_int=float), sort_keys=True)  # 4 and 4.0 are one number
        except ValueError:
            return v
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def assert_same(spark_df, want: Result) -> None:
    assert list(spark_df.columns) == list(want.columns), (spark_df.columns, want.columns)
    a, b = spark_rows(spark_df), rows_of(want.rows)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]


def odd_dir(data_root: str) -> str | None:
    """The small tables with nulls and repeated rows, beside or inside the data folder."""
    for candidate in (os.path.join(data_root, "odd"),
                      os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None
