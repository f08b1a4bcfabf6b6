"""Live bars, late corrections and price alerts over small streams delivered step by step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import EPOCH_2024, message, records
from tidemark.operators.market import price_jumps
from tidemark.operators.records import unique_ticks, checked_ticks
from tidemark.session import run_folder
from tidemark.sources.topic import folder_records
from tidemark.streaming.alerts import alert_table_at, start_jump_alerts
from tidemark.streaming.ingest import DRAIN, stream_bars
from tidemark.streaming.pipeline import IngestPipeline

# (milliseconds after midnight, price); the fourth delivery holds a tick whose window closed.
DELIVERIES = [[(0, 10), (20_000, 20), (70_000, 40)], [(5_000, 60), (89_999, 50)], [(95_000, 70), (200_000, 5)],
              [(30_000, 80), (210_000, 7)]]


def bars_of(frame):
    return {r["window_start"].strftime("%H:%M"): (r["n_ticks"], r["avg_price"], r["min_price"], r["max_price"]) for r in frame.collect()}


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def _prices(spark):
    """Two symbols' prices by minute; NaN, zero and negative means are passed over."""
    prices = {"A": [100, 104, None, 109.3, float("nan"), 90, 0, 94.4, 94.5, 99.3], "B": [50, -1, 52.5, 52, 0.5]}
    rows = [(f"{s}{m}", message(s, p, EPOCH_2024 + 60_000 * m), s.encode()) for s, ps in prices.items() for m, p in enumerate(ps) if p is not None]
    rows.append(("end", message("Z", 1, EPOCH_2024 + 3_600_000), b"Z"))
    return records(spark, [(i, v, k) for i, (_, v, k) in enumerate(rows)])


@pytest.mark.parametrize("cuts", [[60], [2, 3, 6, 60]])
def test_alerts_do_not_depend_on_deliveries(spark, cuts):
    root = run_folder(spark, "alerts")
    table, stream, low = alert_table_at(f"{root}/alerts"), folder_records(spark, f"{root}/landing/*", "*.parquet"), -1
    minute = F.floor((F.get_json_object(F.col("value").cast("string"), "$.ingest_ts").cast("long") - EPOCH_2024) / 60_000)
    for cut in cuts:
        _prices(spark).where((minute > low) & (minute <= cut)).write.parquet(f"{root}/landing/{cut}")
        drain(start_jump_alerts(stream, table, f"{root}/checkpoint", 5, DRAIN))
        low = cut
    got = sorted((r["symbol"], r["window_start"].minute, r["avg_price"], r["prev_price"]) for r in table.read(spark).collect())
    assert got == [("A", 3, 109.3, 104.0), ("A", 5, 90.0, 109.3), ("A", 9, 99.3, 94.5), ("B", 2, 52.5, 50.0), ("B", 4, 0.5, 52.0)]
    assert all(r["change_pct"] == (r["avg_price"] - r["prev_price"]) / r["prev_price"] * 100 for r in table.read(spark).collect())


def test_alerts_equal_those_of_stored_bars(spark, sf0001):
    root = run_folder(spark, "alerts-table")
    source = folder_records(spark, sf0001, "price_records.parquet")
    drain(start_jump_alerts(source, alert_table_at(f"{root}/alerts"), f"{root}/checkpoint", 5, DRAIN))
    pipeline = IngestPipeline.under(f"{root}/sinks")
    pipeline.drain(source, sinks=("bars",))
    got, want = ({(r["symbol"], r["window_start"]): r["change_pct"] for r in f.collect()}
                 for f in (alert_table_at(f"{root}/alerts").read(spark), price_jumps(pipeline.bar_table.read(spark), 5)))
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(want[k]) for k in got)
