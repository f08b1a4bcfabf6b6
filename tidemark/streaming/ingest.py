"""The three ingest queries of the tick topic, each with its own checkpoint.

- ticks: every record decoded and validated; valid ticks appended to the tick
  table, rejects to the reject table (``foreachBatch``).
- bars: valid ticks, one per id, aggregated into watermarked tumbling bars in
  append mode, so each bar is written once, when the watermark passes its end.
- lake: valid ticks appended to the Parquet lake by date and symbol.

Every sink is keyed (tick id, bar key, lake id) and appends only new keys, so
a restarted or replayed micro-batch stores nothing twice. Counts of rows read
and written are logged per batch and kept in a :class:`SinkCounts`.
"""

from __future__ import annotations

import logging
import threading
from collections import Counter
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tidemark.functions.codecs import PARTITION_SHIFT, bytes_text
from tidemark.functions.timefmt import instant
from tidemark.operators.bars import tumbling_bars
from tidemark.operators.records import RECORD_ORIGIN, checked_ticks, stored_rejects
from tidemark.schemas import BAR_COLUMNS, BAR_KEY, TICK_COLUMNS
from tidemark.sinks.keyed import JdbcTable, ParquetTable, IdRanges, append_new_rows, id_bounds
from tidemark.sinks.lake import split_for_lake, write_lake
from tidemark.sources.tables import spread_input

log = logging.getLogger("tidemark.streaming")

# Triggers of the three queries when running continuously.
TICK_TRIGGER = {"processingTime": "10 seconds"}
BAR_TRIGGER = {"processingTime": "10 seconds"}
LAKE_TRIGGER = {"processingTime": "1 minute"}
# Consume what is available, then stop (bounded deliveries, backfills, tests).
DRAIN = {"availableNow": True}

BAR_WIDTH = "1 minute"
WATERMARK_DELAY = "30 seconds"


@dataclass
class SinkCounts:
    """Total rows read and written, as counted by the job; each batch's counts are logged only."""

    _totals: Counter = field(default_factory=Counter)
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def add(self, sink: str, batch_id: int, counter: str, n: int) -> None:
        with self._lock:
            self._totals[counter] += int(n)
        log.info("%s batch %d: %s = %d", sink, batch_id, counter, n)

    def totals(self) -> dict[str, int]:
        with self._lock:
            return dict(self._totals)


class LateDrops(StreamingQueryListener):
    """Counts the rows that queries drop behind their watermark, over all their triggers.

    A query itself only remembers its latest progress. Progress reaches listeners a little
    later than the query's own thread, so :meth:`total` waits for the end of an ended query.
    """

    def __init__(self) -> None:
        self._drops: Counter = Counter()
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        dropped = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        with self._news:
            self._drops[str(event.progress.runId)] += dropped

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def total(self, query: StreamingQuery, timeout: float = 60) -> int:
        """Rows dropped by this run of a query so far, or in all once it has ended."""
        run = str(query.runId)
        with self._news:
            if not query.isActive and not self._news.wait_for(lambda: run in self._ended, timeout):
                raise TimeoutError(f"no end of query run {run} was reported")
            return self._drops[run]


def _stored_ticks(checked: DataFrame, processed_at) -> DataFrame:
    valid = checked.where(F.col("reject_reason").isNull())
    return valid.select(*TICK_COLUMNS, instant(processed_at).alias("processed_at"))


def _batch_summary(checked: DataFrame) -> tuple[int, int, IdRanges, list, list]:
    """Records, rejects, the id ranges and the dates of valid ticks and of rejects of a decoded batch.

    One small aggregate, one row per topic partition back to the driver: the
    id ranges bound the keyed-table lookups of both the tick and the reject
    table, the dates pick both tables' date directories.
    """
    valid_date = F.when(F.col("reject_reason").isNull(), F.to_date("event_time"))
    reject_date = F.when(F.col("reject_reason").isNotNull(), F.to_date("timestamp"))
    rows = (checked.groupBy(F.shiftright("id", PARTITION_SHIFT).alias("_p"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("reject_reason").alias("n_rejects"),
                 F.min("id").alias("lo"), F.max("id").alias("hi"),
                 F.collect_set(valid_date).alias("days"), F.collect_set(reject_date).alias("reject_days")).collect())
    ranges = [(int(r["lo"]), int(r["hi"])) for r in rows]
    dates, reject_dates = (sorted({d for r in rows for d in r[c]}) for c in ("days", "reject_days"))
    return sum(r["n"] for r in rows), sum(r["n_rejects"] for r in rows), ranges, dates, reject_dates


def write_tick_batch(records: DataFrame, tick_table: ParquetTable | JdbcTable,
                     reject_table: ParquetTable | JdbcTable | None, processed_at,
                     counts: SinkCounts | None = None, batch_id: int = 0) -> None:
    """Decode and validate one batch of records, then append new ticks and rejects.

    The decoded batch is persisted once and feeds both outputs and the counts;
    an empty batch writes nothing.
    """
    checked = checked_ticks(spread_input(records), keep=RECORD_ORIGIN).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_read, n_rejects, bounds, dates, reject_dates = _batch_summary(checked)
        if counts is not None:
            counts.add("ticks", batch_id, "records_read", n_read)
        if n_read == 0:
            return
        ticks = _stored_ticks(checked, processed_at)
        n_ticks = append_new_rows(tick_table, ticks, bounds=bounds, label="tick table", dates=dates)
        if reject_table is not None and n_rejects:
            append_new_rows(reject_table, stored_rejects(checked), bounds=bounds, label="reject table", dates=reject_dates)
        if counts is not None:
            counts.add("ticks", batch_id, "ticks_written", n_ticks)
            counts.add("ticks", batch_id, "rejects", n_rejects)
    finally:
        checked.unpersist()


def start_tick_ingest(records: DataFrame, tick_table: ParquetTable | JdbcTable,
                      reject_table: ParquetTable | JdbcTable | None, checkpoint: str,
                      processed_at=None, trigger: dict | None = None,
                      counts: SinkCounts | None = None, name: str | None = None) -> StreamingQuery:
    """Start the tick query: valid ticks to the tick table, rejects to their own table."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_tick_batch(batch, tick_table, reject_table, processed_at, counts, batch_id)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or TICK_TRIGGER)).start()


def stream_bars(records: DataFrame, width: str = BAR_WIDTH, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermarked tumbling bars over the valid ticks of a record stream, one tick per id.

    One watermark covers all symbols: the newest event time seen minus
    ``delay``. Redelivered copies are dropped while their id is within the
    watermark; ticks behind the watermark are left out of bars only.
    """
    # A tick exactly on the watermark is not late, but deduplication drops it. Event times are
    # whole milliseconds, so the added part of one moves no tick to another window.
    valid = (checked_ticks(records).where(F.col("reject_reason").isNull()).select(*TICK_COLUMNS)
             .withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 999 MICROSECONDS"))
             .withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(["id"]))
    return tumbling_bars(valid, width)


def bars_ready(bars: DataFrame) -> DataFrame:
    """Bars with a symbol and both window bounds; others are never written."""
    return bars.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull()
                      & F.col("window_end").isNotNull())


def write_bar_batch(bars: DataFrame, bar_table: ParquetTable | JdbcTable,
                    counts: SinkCounts | None = None, batch_id: int = 0) -> None:
    """Append one batch of closed bars, skipping keys the table already holds.

    One small aggregate gives the batch's window range and dates, which bound
    the lookup of stored keys; an empty batch writes nothing.
    """
    ready = bars_ready(bars).select(*BAR_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = ready.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"),
                            F.collect_set(F.to_date("window_start")).alias("days")).first()
        n = 0
        if summary["lo"] is not None:
            bounds = F.col("window_start").between(F.lit(summary["lo"]), F.lit(summary["hi"]))
            n = append_new_rows(bar_table, ready, bounds=bounds, label="bar table",
                                dates=sorted(summary["days"]))
        if counts is not None:
            counts.add("bars", batch_id, "bars_written", n)
    finally:
        ready.unpersist()


def start_bar_ingest(records: DataFrame, bar_table: ParquetTable | JdbcTable, checkpoint: str,
                     trigger: dict | None = None, counts: SinkCounts | None = None,
                     width: str = BAR_WIDTH, delay: str = WATERMARK_DELAY,
                     name: str | None = None) -> StreamingQuery:
    """Start the bar query: each closed bar appended once to the bar table."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_bar_batch(batch, bar_table, counts, batch_id)

    writer = (stream_bars(records, width, delay).writeStream.outputMode("append")
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or BAR_TRIGGER)).start()


def write_lake_batch(records: DataFrame, lake_path: str,
                     reject_table: ParquetTable | JdbcTable | None,
                     counts: SinkCounts | None = None, batch_id: int = 0) -> None:
    """Append one batch's valid ticks to the lake; unwritable symbols become rejects.

    An empty batch writes nothing; rejects are looked up inside their id ranges.
    """
    checked = checked_ticks(spread_input(records), keep=RECORD_ORIGIN).persist(StorageLevel.MEMORY_AND_DISK)
    valid = (checked.where(F.col("reject_reason").isNull())
             .select(*TICK_COLUMNS, bytes_text("value").alias("value_text"), bytes_text("key").alias("key_text"), F.col("timestamp").alias("arrived")))
    try:
        rows, rejects = split_for_lake(valid)
        n = write_lake(rows, lake_path)
        if reject_table is not None:
            reject_dates = sorted(r[0] for r in rejects.select(F.to_date("arrived")).distinct().collect())
            if reject_dates:
                append_new_rows(reject_table, rejects, bounds=id_bounds(rejects), label="reject table", dates=reject_dates)
        if counts is not None:
            counts.add("lake", batch_id, "lake_rows", n)
    finally:
        checked.unpersist()


def start_lake_ingest(records: DataFrame, lake_path: str, reject_table: ParquetTable | JdbcTable | None,
                      checkpoint: str, trigger: dict | None = None, counts: SinkCounts | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Start the lake query (about one trigger a minute, to limit small files)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_lake_batch(batch, lake_path, reject_table, counts, batch_id)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or LAKE_TRIGGER)).start()


def watermark_drops(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress (see :class:`LateDrops` for all)."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else \
                progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else \
                op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
