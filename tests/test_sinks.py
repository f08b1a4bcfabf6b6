"""Sinks: the lake round trip and pruning, keyed appends, the topic folder."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tests.compare import norm
from tidemark.schemas import TICK_COLUMNS, TICK_SCHEMA
from tidemark.session import run_folder
from tidemark.sinks.keyed import JdbcTable, append_new_rows
from tidemark.sinks.lake import read_lake, split_for_lake, write_lake
from tidemark.sinks.topic import publish_to_folder, topic_folder
from tidemark.streaming.pipeline import tick_table_at

ODD_SYMBOLS = ["ORBUSDT", " ORBUSDT", "orbusdt", "00731", "4096", "ＡＢＣ", "A/B=C", "X" * 200, "", "Y" * 201,
               "é" * 101]


def _ticks(spark):
    when = dt.datetime(2026, 5, 4, 23, 59, 59, 999000)
    rows = [(i, s, 1.0 + i, "tickerfeed", when + dt.timedelta(milliseconds=i), 1777939199999 + i)
            for i, s in enumerate(ODD_SYMBOLS)]
    return spark.createDataFrame(rows, "id long, symbol string, price double, source string, "
                                       "event_time timestamp, ingest_ts long")


def test_lake_round_trip_and_rejects(spark):
    path = run_folder(spark, "lake-test")
    rows, rejects = split_for_lake(_ticks(spark))
    assert sorted(r["id"] for r in rejects.collect()) == [8, 9, 10]
    assert write_lake(rows, path) == len(ODD_SYMBOLS) - 3
    back = read_lake(spark, path)
    assert dict(back.dtypes)["symbol"] == "string"
    want = sorted(tuple(norm(v) for v in r) for r in rows.collect())
    got = sorted(tuple(norm(v) for v in r) for r in back.collect())
    assert got == want
    assert {r["dt"] for r in back.collect()} == {dt.date(2026, 5, 4), dt.date(2026, 5, 5)}
    assert write_lake(rows, path) == 0 and read_lake(spark, path).count() == len(want)


def test_lake_read_prunes_partitions(spark):
    path = run_folder(spark, "lake-prune")
    rows, _ = split_for_lake(_ticks(spark))
    write_lake(rows, path)
    picked = read_lake(spark, path, "2026-05-05", "2026-05-05", ["00731", "4096", "nope"])
    assert sorted(r["symbol"] for r in picked.collect()) == ["00731", "4096"]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan and "symbol" in plan
    assert read_lake(spark, path, "2027-01-01", "2027-01-02").count() == 0


def test_keyed_append_is_idempotent(spark):
    table = tick_table_at(run_folder(spark, "keyed"))
    ticks = _ticks(spark).withColumn("processed_at", F.current_timestamp()).select(*TICK_COLUMNS,
                                                                                  "processed_at")
    doubled = ticks.unionByName(ticks)
    assert append_new_rows(table, doubled) == len(ODD_SYMBOLS)
    assert append_new_rows(table, doubled) == 0
    stored = table.read(spark)
    assert stored.count() == len(ODD_SYMBOLS)
    assert sorted(r["symbol"] for r in stored.collect()) == sorted(ODD_SYMBOLS)


def test_topic_folder_keeps_key_order(spark):
    base = dt.datetime(2026, 5, 4)
    rows = [(i, i % 3, f"K{i % 5}".encode() if i % 7 else None, f"v{i}".encode(),
             base + dt.timedelta(seconds=(i * 37) % 50)) for i in range(200)]
    records = spark.createDataFrame(rows, "response_id long, pos int, key binary, value binary, "
                                          "fetched_at timestamp")
    path = run_folder(spark, "topic")
    assert publish_to_folder(records, path, "market-ticks", partitions=4) == 200
    back = topic_folder(path).read(spark).join(
        records.select("value", "response_id", "pos", "fetched_at"), "value")
    per_key = back.where("key IS NOT NULL").groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    for key in [f"K{i}".encode() for i in range(5)]:
        got = back.where(F.col("key") == F.lit(key)).orderBy("offset").collect()
        order = [(r["fetched_at"], r["response_id"], r["pos"]) for r in got]
        assert order == sorted(order)
    assert back.select("partition", "offset").distinct().count() == 200


def test_jdbc_keys_are_read_by_id_range(spark, monkeypatch):
    """Each id of the ranges is asked for once, over a bounded number of connections."""
    ranges = [(3 << 48, (3 << 48) + 99), (5, 5), (1 << 48, (1 << 48) + 10)]
    table, asked = JdbcTable("jdbc:none", "ticks", TICK_SCHEMA, ["id"], num_partitions=4), []
    stored = spark.range(0, 10)
    monkeypatch.setattr(type(spark.read), "jdbc", lambda self, url, name, predicates, properties: asked.extend(predicates) or stored)
    assert table.read_keys(spark, ranges).count() == 10
    parts = [[tuple(map(int, re.findall(r"\d+", r))) for r in p.split(" OR ")] for p in asked]
    assert len(parts) == 4 and max(sum(b - a + 1 for a, b in p) for p in parts) == 28
    assert sorted(i for p in parts for a, b in p for i in range(a, b + 1)) == sorted(i for a, b in ranges for i in range(a, b + 1))


def test_tick_lookups_read_only_their_dates(spark):
    table = tick_table_at(run_folder(spark, "dated"))
    ticks = _ticks(spark).withColumn("processed_at", F.current_timestamp()).select(*TICK_COLUMNS,
                                                                                  "processed_at")
    append_new_rows(table, ticks)
    keys = table.read_keys(spark, F.col("id").between(0, 3), [dt.date(2026, 5, 5)])
    files = keys.inputFiles()
    assert files and all("/dt=2026-05-05/" in f for f in files)
    assert sorted(r["id"] for r in keys.collect()) == [1, 2, 3]
    many = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    assert sorted(r["id"] for r in table.read_keys(spark, None, many).collect()) == list(range(11))
    assert table.read_keys(spark, None, [dt.date(2030, 1, 1)]).count() == 0
    assert table.read_keys(spark, None, []).count() == 0
    assert table.read(spark).columns == TICK_COLUMNS + ["processed_at"]
