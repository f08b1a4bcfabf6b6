"""Late data: ticks that reach the topic behind the bar query's watermark.

The bar query drops a tick whose event time lies behind the watermark the
previous micro-batch left (the newest event time seen minus the delay); the
tick and lake sinks have no watermark and keep it. :func:`late_ticks` lists
those ticks for two consecutive deliveries of records, and
:func:`watermark_report` reads the drop count from the streaming query itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.records import split_ticks, unique_ticks
from tidemark.streaming.ingest import BAR_WIDTH, WATERMARK_DELAY, watermark_drops


def late_ticks(first: DataFrame, second: DataFrame, delay: str = WATERMARK_DELAY,
               width: str = BAR_WIDTH) -> DataFrame:
    """Valid ticks of the second delivery that fall behind the first delivery's watermark.

    A tick is late when its event time is before ``W1 - delay`` (``W1`` being
    the newest valid event time of the first delivery) and its id did not occur
    in the first delivery. One row per late id, with its symbol, event time and
    the window it would have counted in.
    """
    first_valid, _ = split_ticks(first)
    second_valid, _ = split_ticks(second)
    watermark = first_valid.agg(F.max("event_time") - F.expr(f"INTERVAL {delay}")).scalar()
    fresh = unique_ticks(second_valid).join(first_valid.select("id").distinct(), "id", "left_anti")
    return (fresh.where(F.col("event_time") < watermark)
            .select("id", "symbol", "event_time", F.window("event_time", width).start.alias("window_start")))


def watermark_report(query: StreamingQuery) -> dict:
    """Rows the bar query dropped as late so far, and its current watermark."""
    progress = query.lastProgress or {}
    event_time = progress.get("eventTime", {}) if isinstance(progress, dict) else {}
    return {"rows_dropped_by_watermark": watermark_drops(query), "watermark": event_time.get("watermark")}
