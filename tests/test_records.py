"""Decoding, validation and ids of topic records, checked against a plain Python decoder."""

from __future__ import annotations

import json
import math
import os

import pytest

from tests.helpers import records
from tidemark.operators import records as ops
from tidemark.operators.quotes import poll_records
from tidemark.sources.tables import read_table

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def python_decode(value):
    """The message rules written out directly with Python's json module."""
    empty = (None, None, None, None, None)
    if value is None:
        return empty
    try:
        msg = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return empty
    if not isinstance(msg, dict):
        return empty

    def text(v, numbers=False):
        if isinstance(v, str):
            return v
        if numbers and isinstance(v, int) and not isinstance(v, bool):
            return str(v)
        return None

    price = msg.get("price")
    price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
    ts = msg.get("ingest_ts")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) and INT64[0] <= ts <= INT64[1] else None
    return (text(msg.get("symbol"), numbers=True), price, text(msg.get("source")),
            text(msg.get("event_time")), ts)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    recs = read_table(spark, data_dir, "price_records")
    got = ops.decode_ticks(recs, keep=("partition", "offset", "value")).collect()
    assert len(got) == recs.count()
    bad = []
    for r in got:
        want = python_decode(r["value"])
        have = (r["symbol"], r["price"], r["source"], r["event_time"], r["ingest_ts"])
        if not all(_same(x, y) for x, y in zip(have, want)):
            bad.append((r["value"], have, want))
        assert r["id"] == (r["partition"] << 48) + r["offset"]
    assert not bad, bad[:3]


def test_dirty_messages(spark):
    # Made-up messages covering each decoding rule.
    cases = [
        ('{"symbol":"A","price":1.5,"ingest_ts":1000}', ("A", 1.5, 1000), None),
        ('{"symbol":7,"price":1.5,"ingest_ts":1000}', ("7", 1.5, 1000), None),
        ('{"symbol":"","price":-1,"ingest_ts":1000}', ("", -1.0, 1000), None),
        ('{"symbol":"A","price":1.5}', ("A", 1.5, None), "missing_event_time"),
        ('{"symbol":"A","price":1.5,"ingest_ts":"1000"}', ("A", 1.5, None), "missing_event_time"),
        ('{"symbol":"A","price":1.5,"ingest_ts":1000.5}', ("A", 1.5, None), "missing_event_time"),
        ('{"symbol":"A","price":1.5,"ingest_ts":99999999999999999999}', ("A", 1.5, None),
         "missing_event_time"),
        ('{"symbol":"A","price":1.5,"ingest_ts":9000000000000000}', ("A", 1.5, 9000000000000000),
         "missing_event_time"),
        ('{"symbol":"A","price":"1.5","ingest_ts":1000}', ("A", None, 1000), "missing_price"),
        ('{"Symbol":"A","price":1.5,"ingest_ts":1000}', (None, 1.5, 1000), "missing_symbol"),
        ('{"symbol":"A","price":1.5', (None, None, None), "missing_symbol"),
        ('[{"symbol":"A","price":1.5}]', (None, None, None), "missing_symbol"),
        ("", (None, None, None), "missing_symbol"),
        (None, (None, None, None), "missing_symbol"),
    ]
    rows = [(i, None if v is None else v.encode(), None) for i, (v, _, _) in enumerate(cases)]
    checked = ops.checked_ticks(records(spark, rows)).orderBy("offset").collect()
    for (value, (symbol, price, ts), reason), r in zip(cases, checked):
        assert (r["symbol"], r["price"], r["ingest_ts"]) == (symbol, price, ts), value
        assert r["reject_reason"] == reason, value
    odd = [(0, b'{"symbol":true,"price":1,"ingest_ts":1}', None), (1, b'{"symbol":{"a":1},"price":1}', None),
           (2, b'{"symbol":"true","price":1}', None), (3, b'{"symbol":["x"],"price":1}', None)]
    got = [r["symbol"] for r in ops.decode_ticks(records(spark, odd)).orderBy("id").collect()]
    assert got == [None, None, "true", None]
    typed = [b'{"symbol":"A","price":"NaN","source":5}', b'{"symbol":{"symbol":"x"},"price":2,"event_time":[1]}',
             b'{"symbol":"A","price":1}xyz', b'{"symbol":"A","price":1},{"symbol":"B"}', b'{"symbol":"A","price":1}  ']
    got = ops.decode_ticks(records(spark, [(i, v, None) for i, v in enumerate(typed)])).orderBy("id").collect()
    assert [(r["symbol"], r["price"], r["source"], r["event_time"]) for r in got] == [
        ("A", None, None, None), (None, 2.0, None, None), (None,) * 4, (None,) * 4, ("A", 1.0, None, None)]
    # Numbers keep their own text; what follows a complete object, or single quotes, makes it no message.
    whole = [b'{"symbol":7.10,"price":1}', b'{"symbol":1e3,"price":1}', b'{"price":2, "x":{"symbol":1}, "symbol" : -0 }', b'{"symbol":12345678901234567890123}',
             b'{"symbol":"A","price":1},{"x":1}]', b'{"symbol":"A","price":1}},{"end":1}]', b"{'symbol':'A','price':1}", b'{"symbol":"A","price":1}}']
    got = ops.decode_ticks(records(spark, [(i, v, None) for i, v in enumerate(whole)])).orderBy("id").collect()
    assert [r["symbol"] for r in got] == ["7.10", "1e3", "-0", "12345678901234567890123", None, None, None, None]
    assert [r["price"] for r in got] == [1.0, 1.0, 2.0, None, None, None, None, None]
    nan = ops.checked_ticks(records(spark, [(0, b'{"symbol":"A","price":NaN,"ingest_ts":1}', None)])).first()
    assert math.isnan(nan["price"]) and nan["reject_reason"] is None


def test_valid_and_rejects_partition_the_input(spark, sf001):
    recs = read_table(spark, sf001, "price_records")
    valid, rejects = ops.split_ticks(recs)
    assert valid.count() + rejects.count() == recs.count()
    clean = ops.clean_ticks(ops.decode_ticks(recs))
    assert clean.where("event_time IS NOT NULL").count() == valid.count()


def test_event_time_is_exact_millis(spark):
    rows = [(0, b'{"symbol":"A","price":1,"ingest_ts":1778112000123}', None)]
    r = ops.clean_ticks(ops.decode_ticks(records(spark, rows))).first()
    import datetime as dt
    assert r["event_time"] == dt.datetime(2026, 5, 7, 0, 0, 0, 123000)


def test_encode_round_trip(spark, sf001):
    """Decoding an encoded record gives back the quote's five message values."""
    from pyspark.sql import functions as F
    from tidemark.operators.quotes import flatten_quotes, normalize_quotes
    replies = read_table(spark, sf001, "quote_responses")
    polled = poll_records(replies, read_table(spark, sf001, "watchlists"))
    normalized = normalize_quotes(flatten_quotes(replies)).select(
        "response_id", "pos", F.col("symbol").alias("s0"), F.col("price").alias("p0"),
        F.col("event_time").alias("e0"), F.col("ingest_ts").alias("i0"))
    back = ops.decode_ticks(polled.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)),
                            keep=("response_id", "pos", "key"))
    pairs = back.join(normalized, ["response_id", "pos"])
    assert pairs.count() == polled.count()
    same = (F.col("symbol").eqNullSafe(F.col("s0")) & F.col("price").eqNullSafe(F.col("p0"))
            & F.col("event_time").eqNullSafe(F.col("e0")) & F.col("ingest_ts").eqNullSafe(F.col("i0"))
            & (F.col("source") == "tickerfeed"))
    assert pairs.where(~same).count() == 0
    assert pairs.where(F.col("key").cast("string") != F.col("symbol")).count() == 0


def test_duplicate_report_laws(spark, sf001):
    recs = read_table(spark, sf001, "price_records")
    report = ops.topic_duplicate_report(recs).collect()
    assert sum(r["n_rows"] for r in report) == recs.count()
    assert sum(r["n_offsets"] for r in report) == recs.select("partition", "offset").distinct().count()
    assert all(r["n_redelivered"] == r["n_rows"] - r["n_offsets"] for r in report)


def test_stored_replays_point_at_smallest_id(spark):
    from tests.helpers import at, ticks
    nan = float("nan")
    frame = ticks(spark, [(5, "A", 1, at(1, 0)), (2, "A", 1, at(1, 0)), (9, "A", 1, at(1, 0)),
                          (3, "a", 1, at(1, 0)), (4, "B", nan, at(1, 0)), (7, "B", nan, at(1, 0))])
    got = {(r["id"], r["original_id"]) for r in ops.stored_tick_replays(frame).collect()}
    assert got == {(5, 2), (9, 2), (7, 4)}


def test_bar_replay_dedup_against_python(spark, sf001):
    """Rebuilt bars computed in plain Python from every record, minus the stored keys."""
    import datetime as dt
    from tidemark.plans.jobs import bar_replay_dedup_job
    recs = read_table(spark, sf001, "price_records").select("partition", "offset", "value").collect()
    ticks = {}
    for r in recs:
        symbol, price, _, _, ts = python_decode(r["value"])
        if symbol is None or price is None or ts is None or not (-62135596800000 <= ts <= 253402300799999):
            continue
        ticks[(r["partition"] << 48) + r["offset"]] = (symbol, price, ts)
    groups = {}
    for symbol, price, ts in ticks.values():
        start = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts - ts % 60000)
        groups.setdefault((symbol, start), []).append(price)
    stored = {(r["symbol"], r["window_start"]) for r in read_table(spark, sf001, "minute_bars").collect()}
    want = {k: (len(v), min(v, key=lambda p: (math.isnan(p), p)))
            for k, v in groups.items() if k not in stored}
    got = {(r["symbol"], r["window_start"]): (r["n_ticks"], r["min_price"])
           for r in bar_replay_dedup_job(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and _same(got[k][1], want[k][1]) for k in want)


def test_rejects_are_decided_once_per_record(spark):
    # Made-up records: a redelivered reject, a valid tick, symbols no directory can be named after.
    values = [b'{"price":1}', b'{"price":1}', b'{"symbol":"A","price":1,"ingest_ts":1}']
    values += [message_of(s) for s in ("/" * 90, "__HIVE_DEFAULT_PARTITION__", "", "a" * 201, "/" * 20, "00731")]
    rows = [(max(i, 1), v, None) for i, v in enumerate(values)]
    got = {r["id"]: r["reason"] for r in ops.all_rejects(records(spark, rows)).collect()}
    assert got == {1: "missing_symbol"} | dict.fromkeys((3, 4, 5, 6), "bad_partition_value")
    assert ops.all_rejects(records(spark, rows)).count() == 5


def message_of(symbol: str) -> bytes:
    return json.dumps({"symbol": symbol, "price": 1, "ingest_ts": 1}).encode()


def test_inspection_shows_every_position_once(spark, sf001):
    recs = read_table(spark, sf001, "price_records")
    shown = ops.inspect_topic(recs)
    assert shown.count() == recs.select("topic", "partition", "offset").distinct().count()
    rejects = ops.tick_rejects(ops.checked_ticks(recs)).select("partition", "offset", "reason").distinct()
    assert shown.where("status <> 'valid'").select("partition", "offset", "status").exceptAll(rejects).isEmpty()
    assert shown.where("status <> 'valid'").count() == rejects.count()


def test_usual_messages_need_no_json_parser_and_read_the_same(spark):
    from pyspark.sql import functions as F
    from tidemark.functions.codecs import bytes_text, plain_message_parts
    form = '{"symbol": "%s", "price": %s, "source": "feed", "event_time": "%s", "ingest_ts": %s}'
    usual = [form % v for v in [("AB:C, }", "0.47763831", "now", "1778770396644"), ("", "7", "", "0"), ("00731", "123456789012345.123456789012345", "x", "1")]]
    usual += [usual[0].replace(": ", ":").replace(', "', ',"')]
    other = [form % v for v in [("A", "-0.0", "x", "1"), ("A", "1e3", "x", "1"), ("A", "01", "x", "1"), ("A", "1.", "x", "1"), ("A", '"1"', "x", "1"), ("A", "NaN", "x", "1"),
                                ("a\\u0041", "1", "x", "1"), ("é", "1", "x", "1"), ("A", "1", "x", "9" * 20), ("A\nB", "1", "x", "1"), ("A", "1", "x", "1.0")]]
    other += [usual[0] + "\n", usual[0] + "}", usual[0][:-1], usual[0][:-1] + ', "symbol2": 1}', '{"price": 1, "symbol": "A", "ingest_ts": 1}']
    rows = records(spark, [(i, text.encode(), None) for i, text in enumerate(usual + other)])
    got = ops.decode_ticks(rows, keep=("offset", "value")).withColumn("plain", plain_message_parts(bytes_text("value")).isNotNull()).collect()
    assert len(got) == len(usual + other)
    for r in got:
        assert r["plain"] == (r["offset"] < len(usual)), r["value"]
        want = python_decode(r["value"])
        assert all(_same(a, b) for a, b in zip((r["symbol"], r["price"], r["source"], r["event_time"], r["ingest_ts"]), want)), r["value"]
