"""Recovered ticks against the repair rules written out in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from tests.test_records import python_decode
from tidemark.functions.timefmt import MAX_EPOCH_MILLIS, MIN_EPOCH_MILLIS
from tidemark.operators.records import checked_ticks, tick_rejects
from tidemark.session import run_folder
from tidemark.sources.tables import read_table
from tidemark.streaming.ingest import write_tick_batch
from tidemark.streaming.pipeline import reject_table_at, tick_table_at
from tidemark.streaming.recovery import reprocess_rejects
from tests.helpers import records

EPOCH = dt.datetime(1970, 1, 1)
NUMBER = re.compile(r"\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?infinity|nan)\s*", re.I)


def usable(ts):
    return ts is not None and MIN_EPOCH_MILLIS <= ts <= MAX_EPOCH_MILLIS


def python_recover(value, key):
    """(symbol, price, source, ingest_ts), or None if the record holds no tick."""
    try:
        body = json.loads(value) if value is not None else None
    except ValueError:
        return None
    if isinstance(body, list) and len(body) == 1:
        body = body[0]
    if not isinstance(body, dict):
        return None
    symbol, price, source, text, ts = python_decode(json.dumps(body).encode())
    symbol = symbol if symbol is not None else key or None
    raw = body.get("price")
    if price is None and isinstance(raw, str) and NUMBER.fullmatch(raw):
        price = float(raw)
    if not usable(ts):
        ts = None
        if text and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00", text):
            try:
                ts = (dt.datetime.fromisoformat(text).replace(tzinfo=None) - EPOCH) // dt.timedelta(milliseconds=1)
            except ValueError:
                pass
    return None if symbol is None or price is None or ts is None else (symbol, price, source, ts)


def _comparable(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _check(spark, recs):
    root = run_folder(spark, "recovery")
    ticks, rejects = tick_table_at(f"{root}/ticks"), reject_table_at(f"{root}/rejects")
    write_tick_batch(recs, ticks, rejects, "2026-05-18 00:00:00")
    valid = {r["id"] for r in ticks.read(spark).select("id").collect()}
    stored = {r["id"]: r for r in rejects.read(spark).collect()}
    assert stored.keys() == {r["id"] for r in tick_rejects(checked_ticks(recs)).select("id").collect()}
    want = {i: found for i, r in stored.items() if (found := python_recover(r["value_text"], r["key_text"]))}
    got = {r["id"]: r for r in reprocess_rejects(spark, rejects, ticks, "2026-05-19 00:00:00").collect()}
    assert {i: _comparable((r["symbol"], r["price"], r["source"], r["ingest_ts"])) for i, r in got.items()} == {i: _comparable(w) for i, w in want.items()}
    assert all(r["event_time"] == EPOCH + dt.timedelta(milliseconds=r["ingest_ts"]) for r in got.values())
    after = [r["id"] for r in ticks.read(spark).select("id").collect()]
    assert len(after) == len(set(after)) and set(after) == valid | got.keys() and not valid & got.keys()
    left = {r["id"]: r["reason"] for r in rejects.read(spark).collect()}
    assert left == {i: r["reason"] for i, r in stored.items() if i not in got}
    assert reprocess_rejects(spark, rejects, ticks).count() == 0
    # Delivered once more, the repaired records are rejected again and recovered without a second tick.
    write_tick_batch(recs, ticks, rejects, "2026-05-20 00:00:00")
    assert reprocess_rejects(spark, rejects, ticks).count() == len(got)
    assert ticks.read(spark).count() == len(after) and rejects.read(spark).count() == len(left)
    return got


def test_recovery_from_the_topic(spark, sf001):
    assert len(_check(spark, read_table(spark, sf001, "price_records"))) > 50


def test_each_repair(spark):
    # Made-up faulty messages.
    time = '"event_time":"2026-05-04T00:00:01.123456+00:00"'
    values = ['[{"symbol":"A","price":1,"ingest_ts":5}]', '[{"symbol":"A","price":1,"ingest_ts":5},{}]', "[]", "[[1]]", '{"price":2,"ingest_ts":5}',
              '{"symbol":"A","price":" 1e2 ","ingest_ts":5}', '{"symbol":"A","price":"1,2","ingest_ts":5}', '{"symbol":"A","price":"nan","ingest_ts":5}',
              '{"symbol":7.50,"price":3,%s}' % time, '{"symbol":"A","price":3,"ingest_ts":"9",%s}' % time.replace(".123456", ""),
              '{"symbol":"A","price":3,"event_time":"2026-02-30T00:00:01+00:00"}', '{"symbol":"A","price":3,"event_time":"2026-05-04 00:00:01"}',
              '{"symbol":"A","price":3,"ingest_ts":5', "", None, '{"symbol":"ok","price":1,"ingest_ts":1}']
    keys = [b"K"] * 4 + [b"KEY"] + [None] * 11
    recs = records(spark, [(i, None if v is None else v.encode(), k) for i, (v, k) in enumerate(zip(values, keys))] + [(50, b'{"price":2,"ingest_ts":5}', b"")])
    got = _check_symbols(spark, recs)
    assert got == {0: "A", 4: "KEY", 5: "A", 7: "A", 8: "7.50", 9: "A"}


def _check_symbols(spark, recs):
    root = run_folder(spark, "repairs")
    ticks, rejects = tick_table_at(f"{root}/ticks"), reject_table_at(f"{root}/rejects")
    write_tick_batch(recs, ticks, rejects, None)
    found = {r["id"]: r for r in reprocess_rejects(spark, rejects, ticks).collect()}
    assert found[8]["ingest_ts"] == 1777852801123 and found[9]["ingest_ts"] == 1777852801000 and found[5]["price"] == 100
    return {i: r["symbol"] for i, r in found.items()}
