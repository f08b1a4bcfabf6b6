"""Streaming ingest: stream equals batch, watermark behaviour, restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from tests.helpers import trace_records
from tidemark.operators import records as ops
from tidemark.operators.bars import tumbling_bars
from tidemark.session import run_folder
from tidemark.sources.tables import read_table
from tidemark.sources.topic import folder_records
from tidemark.streaming.ingest import watermark_drops
from tidemark.streaming.late import late_ticks
from tidemark.streaming.pipeline import IngestPipeline


def _bar_rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.select(
        "symbol", "window_start", "window_end", "n_ticks", "min_price", "max_price").collect())


@pytest.fixture(scope="module")
def drained(spark, sf0001):
    pipeline = IngestPipeline.under(run_folder(spark, "stream-test"), processed_at="2026-05-18 00:00:00")
    pipeline.drain(folder_records(spark, sf0001, "price_records.parquet"))
    return pipeline


def test_stream_bars_equal_closed_batch_bars(spark, sf0001, drained):
    valid, _ = ops.split_ticks(read_table(spark, sf0001, "price_records"))
    unique = ops.unique_ticks(valid)
    closed_by = unique.agg(F.max("event_time") - F.expr("INTERVAL 30 SECONDS")).first()[0]
    batch = tumbling_bars(unique).where(F.col("window_end") <= F.lit(closed_by))
    streamed = drained.bar_table.read(spark)
    assert _bar_rows(streamed) == _bar_rows(batch)
    means = streamed.join(batch.select("symbol", "window_start", F.col("avg_price").alias("b")),
                          ["symbol", "window_start"])
    assert means.where(~(F.col("avg_price").eqNullSafe(F.col("b"))
                         | (F.abs(F.col("avg_price") - F.col("b")) <= 1e-9 * F.abs(F.col("b"))))).count() == 0


def test_tick_table_and_counts(spark, sf0001, drained):
    recs = read_table(spark, sf0001, "price_records")
    valid, rejects = ops.split_ticks(recs)
    table = drained.tick_table.read(spark)
    assert table.count() == valid.select("id").distinct().count()
    assert table.select("id").distinct().count() == table.count()
    totals = drained.counts.totals()
    assert totals["records_read"] == recs.count()
    assert totals["rejects"] == rejects.count()
    assert totals["ticks_written"] == table.count()
    assert totals["bars_written"] == drained.bar_table.read(spark).count()
    batch = ops.unique_ticks(valid).withColumn("processed_at", F.lit(None).cast("timestamp"))
    stored = table.withColumn("processed_at", F.lit(None).cast("timestamp"))
    assert sorted(tuple(norm(v) for v in r) for r in stored.collect()) == \
        sorted(tuple(norm(v) for v in r) for r in batch.select(*stored.columns).collect())


def test_replay_adds_nothing(spark, sf0001, drained):
    before = {name: t.read(spark).count() for name, t in
              [("ticks", drained.tick_table), ("bars", drained.bar_table), ("rejects", drained.reject_table)]}
    lake_before = spark.read.parquet(drained.lake_path).count()
    replay = IngestPipeline(drained.tick_table, drained.bar_table, drained.lake_path, drained.reject_table,
                            run_folder(spark, "replay-checkpoints"), "2026-05-19 00:00:00")
    replay.drain(folder_records(spark, sf0001, "price_records.parquet"))
    after = {name: t.read(spark).count() for name, t in
             [("ticks", drained.tick_table), ("bars", drained.bar_table), ("rejects", drained.reject_table)]}
    assert after == before
    assert spark.read.parquet(drained.lake_path).count() == lake_before
    kept = drained.tick_table.read(spark).agg(F.max("processed_at")).first()[0]
    assert str(kept).startswith("2026-05-18")


def test_restart_resumes_from_checkpoint(spark, sf0001, drained):
    again = drained.drain(folder_records(spark, sf0001, "price_records.parquet"), sinks=("ticks",))
    assert all(p["numInputRows"] == 0 for p in again[0].recentProgress)


def test_watermark_trace(spark):
    """One symbol, files delivered one at a time, the query drained after each."""
    files = [[(0, 10), (20000, 20), (59999, 30), (60000, 40), (None, 77)],
             [(89999, 50), (5000, 60)], [(90000, 70)], [(10000, 80)], [(15000, 90)], [(150000, 100)]]
    root = run_folder(spark, "trace")
    pipeline = IngestPipeline.under(root)
    stream = folder_records(spark, f"{root}/landing/*", "*.parquet")
    offset, delivered, query = 0, [], None
    for i, points in enumerate(files):
        frame = trace_records(spark, points, offset)
        offset += len(points)
        frame.coalesce(1).write.parquet(f"{root}/landing/file-{i}")
        delivered.append(frame)
        query = pipeline.drain(stream, sinks=("bars",))[0]
    bars = {str(r["window_start"]): (r["avg_price"], r["min_price"], r["max_price"], r["n_ticks"])
            for r in pipeline.bar_table.read(spark).collect()}
    late = set()
    for i in range(1, len(delivered)):
        earlier = delivered[0]
        for frame in delivered[1:i]:
            earlier = earlier.unionByName(frame)
        late |= {r["id"] for r in late_ticks(earlier, delivered[i]).collect()}
    # Late: 5000 ms behind a 30 s watermark, then 10000 and 15000 after the watermark reached 00:01:00.
    assert late == {6, 8, 9}
    assert bars["2024-01-01 00:00:00"] == (20.0, 10.0, 30.0, 3)
    assert bars["2024-01-01 00:01:00"][1:] == (40.0, 70.0, 3)
    assert "2024-01-01 00:02:00" not in bars
    assert watermark_drops(query) == 0


def test_drop_count_is_reported(spark):
    root = run_folder(spark, "drops")
    pipeline = IngestPipeline.under(root)
    stream = folder_records(spark, f"{root}/landing/*", "*.parquet")
    trace_records(spark, [(0, 1), (120000, 2)], 0).coalesce(1).write.parquet(f"{root}/landing/a")
    pipeline.drain(stream, sinks=("bars",))
    trace_records(spark, [(1000, 3)], 10).coalesce(1).write.parquet(f"{root}/landing/b")
    query = pipeline.drain(stream, sinks=("bars",))[0]
    assert watermark_drops(query) == 1


def test_job_folder_comes_from_session(spark):
    folder = run_folder(spark, "x")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert folder.startswith(root.rstrip("/")) and not os.path.exists(folder)


def test_quote_stream_restart_and_replay(spark, sf0001):
    from tidemark.operators.quotes import poll_records
    from tidemark.sources.topic import folder_responses
    from tidemark.streaming.quotes import start_quote_ingest
    root = run_folder(spark, "quotes")
    watch = read_table(spark, sf0001, "watchlists")
    replies = folder_responses(spark, sf0001, "quote_responses.parquet")
    query, outbox = start_quote_ingest(replies, watch, root)
    query.awaitTermination()
    expected = poll_records(read_table(spark, sf0001, "quote_responses"), watch, keep_order_columns=True)
    assert sorted(tuple(norm(v) for v in r) for r in outbox.read(spark).collect()) == \
        sorted(tuple(norm(v) for v in r) for r in expected.collect())
    again, _ = start_quote_ingest(replies, watch, root)
    again.awaitTermination()
    assert all(p["numInputRows"] == 0 for p in again.recentProgress)
    replay_root = run_folder(spark, "quotes-replay")
    replay, replay_box = start_quote_ingest(replies, watch, replay_root)
    replay.awaitTermination()
    from tidemark.sinks.keyed import append_new_rows
    assert append_new_rows(outbox, replay_box.read(spark)) == 0


def test_drops_are_counted(spark):
    root = run_folder(spark, "drop-counts")
    pipeline = IngestPipeline.under(root)
    stream = folder_records(spark, f"{root}/landing/*", "*.parquet")
    trace_records(spark, [(0, 1), (120000, 2)], 0).coalesce(1).write.parquet(f"{root}/landing/a")
    pipeline.drain(stream, sinks=("ticks", "bars"))
    trace_records(spark, [(1000, 3), (2000, 4)], 10).coalesce(1).write.parquet(f"{root}/landing/b")
    pipeline.drain(stream, sinks=("ticks", "bars"))
    totals = pipeline.counts.totals()
    assert totals["rows_dropped_by_watermark"] == 2 and totals["ticks_written"] == 4


def test_drops_of_all_triggers_are_counted(spark):
    """More triggers than a query remembers progress of, most of them with a late tick."""
    from tidemark.streaming.ingest import DRAIN, LateDrops, start_bar_ingest
    root, drops = run_folder(spark, "many-triggers"), LateDrops()
    for i in range(12):
        trace_records(spark, [(0 if i else 600_000, i)], i).coalesce(1).write.parquet(f"{root}/landing/{i:02}")
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    spark.streams.addListener(drops)
    try:
        query = start_bar_ingest(folder_records(spark, f"{root}/landing/*", "*.parquet", max_files_per_trigger=1),
                                 IngestPipeline.under(root).bar_table, f"{root}/checkpoint", DRAIN)
        query.awaitTermination()
        # The watermark of the first trigger holds from the third on.
        assert drops.total(query) == 10 > watermark_drops(query)
    finally:
        spark.streams.removeListener(drops)
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)


def test_job_ends_when_any_query_ends(spark, sf0001):
    from tidemark.streaming.pipeline import run_until_any_ends
    pipeline = IngestPipeline.under(run_folder(spark, "continuous"))
    queries = pipeline.start(folder_records(spark, sf0001, "price_records.parquet"))
    for q in queries:
        q.processAllAvailable()
    queries[2].stop()
    run_until_any_ends(spark, queries)
    assert not any(q.isActive for q in queries)
    assert pipeline.tick_table.read(spark).count() > 0


def test_streams_read_a_folder_of_part_files(spark, sf0001):
    root = run_folder(spark, "part-files")
    read_table(spark, sf0001, "price_records").repartition(3).write.parquet(f"{root}/price_records.parquet")
    pipeline = IngestPipeline.under(f"{root}/sinks", processed_at="2026-05-18 00:00:00")
    pipeline.drain(folder_records(spark, root, "price_records.parquet"), sinks=("ticks",))
    valid, rejects = ops.split_ticks(read_table(spark, sf0001, "price_records"))
    assert pipeline.tick_table.read(spark).count() == valid.select("id").distinct().count() > 0
    assert pipeline.stored_rejects(spark).count() == rejects.select("id").distinct().count() > 0


def test_tick_on_the_watermark_counts(spark):
    root = run_folder(spark, "boundary")
    pipeline = IngestPipeline.under(root)
    stream = folder_records(spark, f"{root}/landing/*", "*.parquet")
    for i, points in enumerate([[(0, 1), (60000, 2)], [(30000, 5)], [(200000, 9)]]):
        trace_records(spark, points, 10 * i).write.parquet(f"{root}/landing/file-{i}")
        pipeline.drain(stream, sinks=("bars",))
    bars = {str(r["window_start"]): r["n_ticks"] for r in pipeline.bar_table.read(spark).collect()}
    assert bars["2024-01-01 00:00:00"] == 2
