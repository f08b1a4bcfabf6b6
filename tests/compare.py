"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["price_records", "price_ticks", "minute_bars", "quote_responses", "watchlists", "coin_labels"]


class Result:
    """Column names and rows of a DuckDB query."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def drop(self, names: list[str]) -> "Result":
        keep = [i for i, c in enumerate(self.columns) if c not in names]
        return Result([self.columns[i] for i in keep], [tuple(r[i] for i in keep) for r in self.rows])


def duckdb_result(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def norm(v):
    """A comparable, sortable form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def assert_same_rows(spark_df, expected: Result, ordered: bool = False) -> None:
    """Same columns, same multiset of rows (floats to 1e-9 relative, NaN equal to NaN)."""
    columns = list(spark_df.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    g = spark_rows(spark_df)
    e = [tuple(norm(v) for v in row) for row in expected.rows]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
