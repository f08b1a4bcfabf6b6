"""Quote replies: flattening, price parsing, watchlists and the error split."""

from __future__ import annotations

import datetime as dt

from tidemark.functions.prices import parse_price
from tidemark.operators import quotes
from tidemark.schemas import RESPONSE_SCHEMA
from tidemark.sources.tables import read_table


def test_price_texts(spark):
    texts = [" 0.27914403 ", "1e-5", "-0.00000001", "NaN", "nan", "-Infinity", "1,234.50", "abc", "",
             None, "1.5d", "inf", "0x10", ".5", "5."]
    got = [r["p"] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_price("t").alias("p")).collect()]
    assert got[0] == 0.27914403 and got[1] == 1e-5 and got[2] == -1e-8
    assert got[3] != got[3] and got[4] != got[4] and got[5] == float("-inf")
    assert got[6:12] == [None] * 6 and got[12] is None
    assert got[13:] == [0.5, 5.0]


def test_flatten_and_errors_split_every_reply(spark, sf001):
    replies = read_table(spark, sf001, "quote_responses")
    flat_ids = quotes.flatten_quotes(replies).select("response_id").distinct()
    err_ids = quotes.quote_response_errors(replies).select("response_id")
    assert flat_ids.join(err_ids, "response_id").count() == 0
    assert flat_ids.count() + err_ids.count() == replies.count()


def test_made_up_replies(spark):
    # Made-up replies: a quote array, an error object, a truncated array, an empty one.
    when = dt.datetime(2026, 5, 4, 0, 0, 1, 123456)
    rows = [(1, 1, when, 200, '[{"symbol":"orbusdt","price":"1.5"},{"symbol":"ORBUSDT","price":null},'
                               '{"symbol":"ORBUSDT","price":"2.0"}]'),
            (2, 1, when, 200, '{"code":-1,"msg":"x"}'), (3, 1, when, 200, '[{"symbol":"A"'),
            (4, 1, when, 200, "[]"), (5, 1, when, 429, "[]"), (6, 1, when, 200, None)]
    replies = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    reasons = {r["response_id"]: r["reason"] for r in quotes.quote_response_errors(replies).collect()}
    assert reasons == {2: "not_quote_array", 3: "not_quote_array", 4: "empty_array", 5: "http_status",
                       6: "no_body"}
    normalized = quotes.normalize_quotes(quotes.flatten_quotes(replies)).orderBy("pos").collect()
    assert [r["pos"] for r in normalized] == [0, 1, 2]
    assert normalized[0]["event_time"] == "2026-05-04T00:00:01.123456+00:00"
    assert normalized[0]["ingest_ts"] == 1777852801123
    watch = spark.createDataFrame([(1, " orbusdt , ,ORBUSDT,btc")], "watchlist_id long, symbols string")
    parsed = {r["symbol"]: r["pos"] for r in quotes.parse_watchlists(watch).collect()}
    assert parsed == {"ORBUSDT": 0, "BTC": 2}
    kept = quotes.poll_records(replies, watch).collect()
    assert [(r["response_id"], r["pos"]) for r in kept] == [(1, 2)]
    rejects = quotes.quote_rejects(quotes.normalize_quotes(quotes.flatten_quotes(replies))).collect()
    assert [(r["pos"], r["reason"]) for r in rejects] == [(1, "bad_price")]


def _parsed(df):
    return sorted(tuple(r) for r in quotes.parse_watchlists(df).collect())


def test_watchlist_laws(spark):
    a = spark.createDataFrame([(1, "A,b, c ")], "watchlist_id long, symbols string")
    b = spark.createDataFrame([(1, " a ,B,,C,a,b")], "watchlist_id long, symbols string")
    assert _parsed(a) == _parsed(b)
    blank = spark.createDataFrame([(1, " , ,"), (2, None)], "watchlist_id long, symbols string")
    assert quotes.parse_watchlists(blank).count() == 0


def test_odd_reply_bodies(spark):
    # Made-up bodies: elements that are no quotes, and text after the array.
    when = dt.datetime(2026, 5, 4, 0, 0, 1)
    bodies = ['[{"symbol":7,"price":"1"},5,{"symbol":"A","price":" 2.50 "}]', '[{"symbol":"A","price":"1"}]xyz', "[],[]", " [ ] ", '[{"symbol":"B","price":"1"}],[]]', "[{'symbol':'C','price':'1'}]"]
    replies = spark.createDataFrame([(i, 1, when, 200, b) for i, b in enumerate(bodies)], RESPONSE_SCHEMA)
    got = [(r["response_id"], r["pos"], r["symbol"], r["price_text"]) for r in quotes.flatten_quotes(replies).orderBy("pos").collect()]
    assert got == [(0, 0, None, "1"), (0, 1, None, None), (0, 2, "A", " 2.50 ")]
    errors = {r["response_id"]: r["reason"] for r in quotes.quote_response_errors(replies).collect()}
    assert errors == dict.fromkeys((1, 2, 4, 5), "not_quote_array") | {3: "empty_array"}
