"""Run reference SQL in DuckDB over a table folder and compare result sets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", round(float(v), 6))
    if v is None:
        return ("z", "")
    return ("s", str(v))


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return rows_of(duck(folder).execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a) == sorted(b)
