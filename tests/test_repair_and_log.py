"""Ingestion repair and the progress log against plain Python over small topics."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import EPOCH_2024, message, trace_records
from tidemark.schemas import RECORD_SCHEMA
from tidemark.session import run_folder
from tidemark.sources.topic import folder_records
from tidemark.streaming.ingest import DRAIN
from tidemark.streaming.progress import delivery_counts, last_row, progress_table_at, start_progress_log
from tidemark.streaming.repair import TopicStore, missing_records, repair_ingestion

MIDNIGHT = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def topics():
    """Records of two topics with the same partitions and offsets: arrival, event and offset gaps vary; some arrive twice."""
    rng, rows = random.Random(6), []
    for topic in ("desk", "venue"):
        for partition in range(3):
            offset = 0
            for i in range(150):
                offset += rng.choice([1, 1, 1, 2, 40])
                arrived = MIDNIGHT + dt.timedelta(seconds=i * 4)
                event = i * 4000 - rng.choice([0, 1000, 20_000, 200_000])
                value = message("A", 1.0, EPOCH_2024 + event) if rng.random() < 0.9 else rng.choice([None, b"{", b""])
                rows += [(b"A", value, topic, partition, offset, arrived, 0)] * rng.choice([1, 1, 1, 2])
    return rows


def python_ranges(rows, held):
    found = {}
    for topic, partition in sorted({(r[2], r[3]) for r in rows}):
        open_range = None
        for offset, value in sorted({(r[4], r[1]) for r in rows if (r[2], r[3]) == (topic, partition)}, key=lambda p: p[0]):
            if (topic, partition, offset) in held:
                open_range = None
                continue
            if open_range is None:
                open_range = found[topic, partition, offset] = [offset, 0, 0]
            open_range[0] = offset
            open_range[1] += 1
            open_range[2] += bool(value and len(value) > 1)
    return {k: tuple(v) for k, v in found.items()}


@pytest.mark.parametrize("block", [1_000_000, 50])
def test_missing_ranges_are_found_and_repaired(spark, topics, monkeypatch, block):
    monkeypatch.setattr("tidemark.streaming.repair.BLOCK_OFFSETS", block)
    rng = random.Random(block)
    lost = {(t, p, o) for _, _, t, p, o, at, _ in topics if at.minute in (2, 3) or (t, p) == ("desk", 1) or rng.random() < 0.1}
    records, store = spark.createDataFrame(topics, RECORD_SCHEMA), TopicStore.under(run_folder(spark, "repair"))
    store.ingest(spark.createDataFrame([r for r in topics if r[2:5] not in lost], RECORD_SCHEMA))
    got = {(r["topic"], r["partition"], r["first_offset"]): (r["last_offset"], r["n_records"], r["n_ticks"])
           for r in repair_ingestion(records, store).collect()}
    assert got == python_ranges(topics, {r[2:5] for r in topics} - lost)
    assert missing_records(records, store.keys(spark)).count() == 0
    assert store.keys(spark).count() == len({r[2:5] for r in topics})
    assert repair_ingestion(records, store).count() == 0


def python_log(rows):
    out, newest = {}, None
    for minute in sorted({r[5].replace(second=0) for r in rows}):
        here = [r for r in rows if r[5].replace(second=0) == minute]
        single = {r[2:5]: r[1] for r in here}
        events = [MIDNIGHT + dt.timedelta(milliseconds=int(v.split(b'"ingest_ts": ')[1][:-1]) - EPOCH_2024) for v in single.values() if v and len(v) > 1]
        ends = [e.replace(second=0, microsecond=0) + dt.timedelta(minutes=1) for e in events]
        late = 0 if newest is None else sum(e <= newest - dt.timedelta(seconds=30) for e in ends)
        newest = max([*events, newest] if newest else events, default=None)
        out[minute] = (len(here), len(events), len(single) - len(events), late, newest and newest - dt.timedelta(seconds=30))
    return out


def _log(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def test_log_does_not_depend_on_triggers(spark, topics):
    want = python_log(topics)
    assert sum(v[3] for v in want.values()) > 0
    records, root = spark.createDataFrame(topics, RECORD_SCHEMA), run_folder(spark, "log")
    log, cuts = progress_table_at(f"{root}/log"), [0, 1, 4, 5, 60]
    for low, high in zip(cuts[:-1], cuts[1:]):
        minute = F.minute("timestamp")
        records.where((minute >= low) & (minute < high)).write.parquet(f"{root}/landing/{low}")
        start_progress_log(folder_records(spark, f"{root}/landing/*", "*.parquet"), log, f"{root}/checkpoint", trigger=DRAIN).awaitTermination()
    assert _log(log.read(spark)) == want
    start_progress_log(folder_records(spark, f"{root}/landing/*", "*.parquet"), log, f"{root}/replay", trigger=DRAIN).awaitTermination()
    assert _log(log.read(spark)) == want
    assert _log(delivery_counts(records, last_row(spark, log, MIDNIGHT))) == want


def test_deliveries_without_ticks(spark):
    frame = trace_records(spark, [(None, 1)], 0)
    log = progress_table_at(run_folder(spark, "no-ticks"))
    assert _log(delivery_counts(frame, last_row(spark, log, MIDNIGHT))) == {MIDNIGHT: (1, 0, 1, 0, None)}
