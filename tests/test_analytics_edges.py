"""Hand-worked look-back cases: ties, exclusive cutoff, zero and missing references."""

from __future__ import annotations

import math

import pytest

from tests.helpers import at, ticks
from tidemark.operators import analytics
from tidemark.operators.bars import bar_detail, candles
from tidemark.plans.dashboard import dashboard_refresh
from tidemark.schemas import BAR_SCHEMA

AS_OF = "2026-05-17 12:00:00"


@pytest.fixture(scope="module")
def edge_ticks(spark):
    return ticks(spark, [
        (1, "UP", 1, at(11, 50)), (2, "UP", 100, at(11, 51)), (3, "UP", 110, at(11, 59)),
        (4, "TIE", 20, at(11, 55)), (5, "TIE", 10, at(11, 55)),
        (6, "FLAT", 50, at(11, 58)),
        (7, "ZERO", 0, at(11, 52)), (8, "ZERO", 10, at(11, 53)),
        (9, "OLD", 7, at(11, 0)),
        (10, "NEXT", 10, at(12, 5)),
    ])


def _by_symbol(df):
    return {r["symbol"]: r.asDict() for r in df.collect()}


def test_price_change_cases(edge_ticks):
    got = _by_symbol(analytics.price_change(edge_ticks, AS_OF, 10))
    assert (got["UP"]["price"], got["UP"]["ref_price"], got["UP"]["change_pct"]) == (110, 100, 10)
    assert (got["TIE"]["price"], got["TIE"]["ref_price"], got["TIE"]["change_pct"]) == (10, 20, -50)
    assert got["FLAT"]["change_pct"] == 0
    assert got["ZERO"]["ref_price"] == 0 and got["ZERO"]["change_pct"] is None
    assert got["OLD"]["ref_price"] is None and got["OLD"]["change_pct"] is None
    assert got["NEXT"]["change_pct"] == 0


def test_trend_and_range(edge_ticks):
    trend = _by_symbol(analytics.price_trend(edge_ticks, AS_OF, 10))
    assert {s: r["rising"] for s, r in trend.items()} == {
        "UP": True, "TIE": False, "FLAT": True, "ZERO": True, "NEXT": True}
    rng = _by_symbol(analytics.price_range(edge_ticks, AS_OF, 10))
    assert (rng["UP"]["lower_bound"], rng["UP"]["upper_bound"]) == pytest.approx((98.5, 111.5))
    assert (rng["FLAT"]["lower_bound"], rng["FLAT"]["upper_bound"]) == pytest.approx((49.95, 50.05))
    assert (rng["ZERO"]["lower_bound"], rng["ZERO"]["upper_bound"]) == pytest.approx((-1.5, 11.5))
    assert (rng["NEXT"]["lower_bound"], rng["NEXT"]["upper_bound"]) == pytest.approx((9.99, 10.01))
    assert "OLD" not in rng


def test_freshness(edge_ticks):
    row = analytics.freshness(edge_ticks, AS_OF).first()
    assert (row["n_recent"], row["is_fresh"]) == (3, True)
    old_only = edge_ticks.where("symbol = 'OLD'")
    stale = analytics.freshness(old_only, AS_OF)
    assert stale.first()["n_recent"] == 0
    with pytest.raises(analytics.StaleDataError):
        analytics.enforce_freshness(stale)
    per_symbol = _by_symbol(analytics.symbol_freshness(edge_ticks, AS_OF))
    assert sum(r["n_recent"] for r in per_symbol.values()) == 3


def test_nan_prices(spark):
    nan = float("nan")
    frame = ticks(spark, [(1, "N", 5, at(11, 55)), (2, "N", nan, at(11, 56)),
                          (3, "M", nan, at(11, 55)), (4, "M", nan, at(11, 56))])
    rng = _by_symbol(analytics.price_range(frame, AS_OF, 10))
    assert rng["N"]["lo"] == 5 and rng["N"]["hi"] == 5
    assert math.isnan(rng["M"]["lo"]) and math.isnan(rng["M"]["lower_bound"])
    trend = _by_symbol(analytics.price_trend(frame, AS_OF, 10))
    assert trend["N"]["rising"] is False and trend["M"]["rising"] is False
    change = _by_symbol(analytics.price_change(frame, AS_OF, 10))
    assert math.isnan(change["N"]["change_pct"])


def test_texts(spark, edge_ticks):
    labels = spark.createDataFrame([("UP", "▲ UP")], "symbol string, label string")
    rows = _by_symbol(analytics.ticker_summary(edge_ticks, labels, AS_OF, 10))
    assert rows["UP"]["label"] == "▲ UP" and rows["TIE"]["label"] == "TIE"
    assert rows["UP"]["price_text"] == "110.00" and rows["UP"]["change_text"] == "+10.00% (10m)"
    assert rows["TIE"]["change_text"] == "-50.00% (10m)"
    assert rows["ZERO"]["change_text"] is None and rows["OLD"]["change_text"] is None
    board = _by_symbol(dashboard_refresh(edge_ticks, labels, AS_OF, 10))
    assert board["OLD"]["rising"] is None and board["OLD"]["lower_bound"] is None
    assert len({r["last_update"] for r in board.values()}) == 1


def test_number_formats(spark):
    frame = spark.createDataFrame([(v,) for v in [0.125, 2.675, 1.005, 10.345, 1234.5, -0.001]], "x double")
    from tidemark.functions.prices import change_text, price_text, round_half_even
    got = frame.select(price_text("x").alias("p"), round_half_even("x").alias("r"),
                       change_text("x", 10).alias("c")).collect()
    assert [r["p"] for r in got] == ["0.12", "2.67", "1.00", "10.35", "1,234.50", "-0.00"]
    assert [r["r"] for r in got][:4] == [0.12, 2.68, 1.0, 10.34]
    assert got[4]["c"] == "+1234.50% (10m)" and got[5]["c"] == "-0.00% (10m)"


def test_candles_limit_then_lag(spark):
    import datetime as dt
    base = dt.datetime(2026, 5, 17, 12, 0)
    rows = [("S", base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m + 1), mean, mean, mean, 1)
            for m, mean in [(0, 10.0), (1, 20.0), (2, 15.0), (5, 30.0)]]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    got = [(r["open"], r["close"]) for r in candles(bars, n=3).orderBy("window_start").collect()]
    assert got == [(20, 20), (20, 15), (15, 30)]
    assert bar_detail(bars, n=3).count() == 3


def test_lookback_bounds(edge_ticks):
    ids = {r["id"] for r in analytics.lookback_filter(edge_ticks, AS_OF, 10).collect()}
    assert 1 not in ids and 9 not in ids and 10 in ids
    with pytest.raises(ValueError):
        analytics.lookback_filter(edge_ticks, AS_OF, 61)


def test_named_parameters_are_bound(spark, edge_ticks):
    import datetime as dt
    bars = spark.createDataFrame([], BAR_SCHEMA)
    args = {"s": "x' OR '1'='1", "m": 10, "as_of": dt.datetime(2026, 5, 17, 12, 0)}
    assert analytics.run_named_query(edge_ticks, bars, analytics.HISTORY_QUERY, args).count() == 0
    args["s"] = "UP"
    assert [r["id"] for r in analytics.run_named_query(edge_ticks, bars, analytics.HISTORY_QUERY,
                                                       args).collect()] == [2, 3]


def test_texts_match_python_formatting(spark):
    import random
    from tidemark.functions.prices import change_text, price_text, round_half_even
    rng = random.Random(7)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9) for _ in range(3000)]
    values += [round(rng.uniform(0, 100), 3) for _ in range(1000)] + [x + 0.005 for x in range(200)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    got = frame.select("x", price_text("x").alias("p"), change_text("x", 10).alias("c"),
                       round_half_even("x").alias("r")).collect()
    for row in got:
        x = row["x"]
        assert row["p"] == f"{x:,.2f}", x
        assert row["c"] == f"{x:+.2f}% (10m)", x
    frame_r = [(row["x"], row["r"]) for row in got]
    import numpy as np
    assert all(r == float(np.round(x * 100) / 100) for x, r in frame_r)


def test_history_of_all_symbols_is_ordered(edge_ticks):
    rows = [(r["symbol"], r["event_time"], r["id"])
            for r in analytics.price_history_all(edge_ticks, AS_OF, 10).collect()]
    assert rows == sorted(rows)
    assert {r[2] for r in rows} == {2, 3, 4, 5, 6, 7, 8, 10}
