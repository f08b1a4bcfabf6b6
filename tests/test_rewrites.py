"""Rewriting dates of stored tables: lake compaction and trimming the tick table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from tidemark.operators.analytics import latest_price
from tidemark.schemas import LAKE_COLUMNS, TICK_SCHEMA
from tidemark.session import run_folder
from tidemark.sinks.export import day_files_at, export_inserted, export_ticks, exported_ticks
from tidemark.sinks.keyed import ParquetTable
from tidemark.sinks.lake import compact_lake, lake_files, read_lake, split_for_lake, write_lake

START = dt.datetime(2026, 5, 4, 12)


def _ticks(spark, ids, symbols=("ORBUSDT", "00731", " a/b=c"), hours=7):
    rows = [(i, symbols[i % len(symbols)], i / 8, None if i % 5 else "tickerfeed", START + dt.timedelta(hours=hours * i), i) for i in ids]
    return spark.createDataFrame(rows, "id long, symbol string, price double, source string, event_time timestamp, ingest_ts long")


def _rows(frame):
    return sorted((tuple(norm(v) for v in r) for r in frame.collect()), key=str)


def _lake(spark, batches):
    path = run_folder(spark, "compact")
    for ids in batches:
        write_lake(split_for_lake(_ticks(spark, ids))[0], path)
    return path


def test_compaction_keeps_every_row_in_one_file(spark):
    path = _lake(spark, [range(0, 30, 3), range(1, 30, 3), range(2, 30, 3), range(30, 60), range(60, 90)])
    write_lake(split_for_lake(_ticks(spark, range(100, 160), hours=0))[0], path)
    write_lake(split_for_lake(_ticks(spark, range(160, 200), hours=0))[0], path)
    before, old_files = _rows(read_lake(spark, path)), set(read_lake(spark, path).inputFiles())
    assert lake_files(spark, path).agg(F.max("n_files")).first()[0] > 1
    dates = compact_lake(spark, path, last_day="2026-05-20")
    assert dates and max(dates) <= dt.date(2026, 5, 20)
    assert _rows(read_lake(spark, path)) == before
    assert lake_files(spark, path).agg(F.max("n_files")).first()[0] == 1
    assert compact_lake(spark, path) == []
    # Old files stay where they are, and later writes and lookups go to the new ones.
    assert set(spark.read.parquet(path).inputFiles()) == old_files
    assert write_lake(split_for_lake(_ticks(spark, range(100, 203), hours=0))[0], path) == 3
    assert write_lake(split_for_lake(_ticks(spark, range(0, 90)))[0], path) == 0
    assert _rows(read_lake(spark, path)) == _rows(split_for_lake(_ticks(spark, range(90)).union(_ticks(spark, range(100, 203), hours=0)))[0].select(*LAKE_COLUMNS))
    assert read_lake(spark, path, "2026-05-04", "2026-05-04", ["00731"]).where("symbol <> '00731' or dt <> '2026-05-04'").count() == 0
    assert compact_lake(spark, path) == [dt.date(2026, 5, 4)]


def test_many_directories_are_listed_in_few_tasks(spark, tmp_path):
    path, group = str(tmp_path / "lake"), "list many directories"
    rows = spark.range(150).selectExpr("id", "concat('S', id) symbol", "1.5D price", "'feed' source", "timestamp'2026-05-04 00:00:00' event_time",
                                       "0L ingest_ts", "date'2026-05-04' dt")
    rows.coalesce(1).write.partitionBy("dt", "symbol").parquet(path)
    spark.sparkContext.setJobGroup(group, group)
    try:
        assert read_lake(spark, path).schema.names and lake_files(spark, path).schema.names
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    sizes = [tracker.getStageInfo(s).numTasks for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert sizes and max(sizes) <= 2 * spark.sparkContext.defaultParallelism
    files = lake_files(spark, path).collect()
    assert len(files) == 150 and all(f.n_files == 1 and f.bytes > 0 for f in files)


def test_large_data_stays_in_several_files(spark):
    path = _lake(spark, [])
    for low in range(0, 4000, 1000):
        write_lake(split_for_lake(_ticks(spark, range(low, low + 1000), ("A",), hours=0))[0], path)
    size = lake_files(spark, path).first()["bytes"]
    assert compact_lake(spark, path, target_bytes=size // 2 - 1) == [START.date()]
    assert lake_files(spark, path).first()["n_files"] in (1, 2) and read_lake(spark, path).count() == 4000


def test_a_run_that_stops_midway_changes_nothing(spark, monkeypatch):
    path = _lake(spark, [range(0, 20, 2), range(1, 20, 2)])
    write_lake(split_for_lake(_ticks(spark, range(20, 40), hours=0))[0], path)
    write_lake(split_for_lake(_ticks(spark, range(40, 60), hours=0))[0], path)
    before = _rows(read_lake(spark, path))
    listed = ParquetTable._files
    calls = []

    def stopped(self, *args):
        calls.append(1)
        if len(calls) == 2:
            write_lake(split_for_lake(_ticks(spark, [61], hours=0))[0], path)
        return listed(self, *args)

    monkeypatch.setattr(ParquetTable, "_files", stopped)
    with pytest.raises(RuntimeError, match="run again"):
        compact_lake(spark, path)
    monkeypatch.undo()
    assert len(_rows(read_lake(spark, path))) == len(before) + 1
    assert compact_lake(spark, path)
    assert len(_rows(read_lake(spark, path))) == len(before) + 1


def test_export_in_many_runs_equals_one(spark):
    """Copies fall into the same and into later runs; NaN and null contents have copies too."""
    nan = float("nan")
    def rows(ids):
        when = [START + dt.timedelta(days=i % 3) for i in range(12)]
        return spark.createDataFrame([(i, " a" if i % 2 else "", nan if i % 3 else 1.0, None, when[i % 12 % 6], None, START) for i in ids], TICK_SCHEMA)

    root = run_folder(spark, "export")
    table, days = ParquetTable(f"{root}/table", TICK_SCHEMA, ["id"]), day_files_at(f"{root}/days")
    for low, high in ((0, 5), (5, 9), (9, 30)):
        table.write(rows(range(low, high)))
        # This run stopped before it noted its end.
        export_ticks(table.read(spark).where(F.col("id") >= low), days)
        assert export_inserted(spark, table, days) == 0
    table.write(rows(range(30, 31)).withColumn("symbol", F.lit("new")))
    assert export_inserted(spark, table, days) == 1 and export_inserted(spark, table, days) == 0
    once = day_files_at(f"{root}/once")
    export_inserted(spark, table, once)
    assert _rows(exported_ticks(spark, days)) == _rows(exported_ticks(spark, once))
    assert {r["id"] for r in exported_ticks(spark, days).collect()} == {0, 1, 2, 3, 4, 5, 30}
