"""Small record and tick frames built inside the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import RECORD_SCHEMA, TICK_SCHEMA

EPOCH_2024 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def message(symbol, price, ingest_ts, source="tickerfeed") -> bytes:
    body = {"symbol": symbol, "price": price, "source": source, "event_time": None, "ingest_ts": ingest_ts}
    return json.dumps(body).encode("utf-8")


def records(spark: SparkSession, rows: list[tuple], partition: int = 0) -> DataFrame:
    """Records from (offset, value bytes or None, key or None) tuples in one partition."""
    arrived = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(key, value, "market-ticks", partition, offset, arrived, 0) for offset, value, key in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def trace_records(spark: SparkSession, points: list[tuple], first_offset: int, symbol: str = "A"
                  ) -> DataFrame:
    """Records for (milliseconds after 2024-01-01, price) points; a None time leaves ingest_ts out."""
    rows = []
    for i, (ms, price) in enumerate(points):
        ts = None if ms is None else EPOCH_2024 + ms
        rows.append((first_offset + i, message(symbol, price, ts), symbol.encode()))
    return records(spark, rows)


def at(hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, 17, hh, mm, ss)


def ticks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Stored ticks from (id, symbol, price, event_time) tuples."""
    data = [(i, s, float(p), "tickerfeed", t, None, None) for i, s, p, t in rows]
    return spark.createDataFrame(data, TICK_SCHEMA)
