"""Reports over the stored ticks' whole history: daily market table and feed outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.prices import percent_change
from tidemark.functions.timefmt import tick_order

GAP_MINUTES = 5


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close per symbol and UTC date, with the change against the previous close.

    Ticks without a finite positive price do not count. The first and last tick of a day go by
    ``event_time``, then ``id``. ``prev_close`` is the close of the symbol's nearest earlier
    day with ticks; only days, not ticks, meet in one window partition.
    """
    order = tick_order("event_time", "id")
    days = (ticks.where((F.col("price") > 0) & (F.col("price") < F.lit(float("inf"))))
            .groupBy("symbol", F.to_date("event_time").alias("dt"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("n_ticks")))
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("dt"))
    return (days.withColumn("prev_close", previous)
            .withColumn("change_pct", (F.col("close") - F.col("prev_close")) / F.col("prev_close") * 100))


def feed_gaps(ticks: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """Silences of more than ``minutes`` between successive ticks, per symbol.

    Every symbol has a row. Gaps are found within each hour and then between the hours'
    first and last ticks, so no task sorts all ticks of a busy symbol.
    """
    def gap(start, end):
        """Length, start (negated, so that the greatest gap is the earliest of the longest) and end."""
        length = F.unix_micros(end) - F.unix_micros(start)
        return F.when(length > minutes * 60_000_000, F.struct(length.alias("length"), (-F.unix_micros(start)).alias("before"),
                                                              start.alias("start"), end.alias("end")))

    at = F.col("event_time")
    hour = Window.partitionBy("symbol", "hour")
    hours = (ticks.select("symbol", "event_time", F.date_trunc("hour", at).alias("hour"))
             .withColumn("gap", gap(F.lag(at).over(hour.orderBy(at)), at))
             .groupBy("symbol", "hour")
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("gap").alias("n"),
                  F.sum("gap.length").alias("silent"), F.max("gap").alias("longest")))
    before = gap(F.lag("last").over(Window.partitionBy("symbol").orderBy("hour")), F.col("first"))
    return (hours.withColumn("between", before).groupBy("symbol")
            .agg((F.sum("n") + F.count("between")).alias("n_gaps"),
                 ((F.coalesce(F.sum("silent"), F.lit(0)) + F.coalesce(F.sum("between.length"), F.lit(0))) / 1e6).alias("silent_seconds"),
                 F.greatest(F.max("longest"), F.max("between")).alias("longest"))
            .select("symbol", "n_gaps", "silent_seconds", F.col("longest.start").alias("longest_start"),
                    F.col("longest.end").alias("longest_end")))


def price_jumps(bars: DataFrame, percent: float = 5.0) -> DataFrame:
    """Bars whose mean lies ``percent`` or more above or below that of the symbol's previous bar.

    Bars with a null, NaN, infinite, zero or negative mean are passed over, also as previous
    ones. The previous bar may be of any age. This is the batch form of the stream's price alerts.
    """
    usable = bars.where((F.col("avg_price") > 0) & (F.col("avg_price") < F.lit(float("inf"))))
    change = percent_change("avg_price", "prev_price")
    return (usable.withColumn("prev_price", F.lag("avg_price").over(Window.partitionBy("symbol").orderBy("window_start")))
            .select("symbol", "window_start", "avg_price", "prev_price", change.alias("change_pct"))
            .where(F.abs("change_pct") >= percent))


# --- reference SQL (DuckDB dialect) -------------------------------------------

PRICE_JUMPS_SQL = """
WITH b AS (
  SELECT symbol, window_start, avg_price, lag(avg_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_price
  FROM minute_bars WHERE avg_price > 0 AND isfinite(avg_price)),
c AS (SELECT *, (avg_price - prev_price) / prev_price * 100 AS change_pct FROM b)
SELECT * FROM c WHERE abs(change_pct) >= 5
"""

DAILY_OHLC_SQL = """
WITH d AS (
  SELECT symbol, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS dt,
         first(price ORDER BY event_time, id) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY event_time, id) AS close, count(*) AS n_ticks
  FROM price_ticks WHERE price > 0 AND isfinite(price) GROUP BY ALL),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY dt) AS prev_close FROM d)
SELECT *, (close - prev_close) / prev_close * 100 AS change_pct FROM p
"""

FEED_GAPS_SQL = """
WITH t AS (SELECT DISTINCT symbol, event_time FROM price_ticks),
l AS (SELECT symbol, event_time, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS before FROM t),
g AS (SELECT *, epoch_us(event_time) - epoch_us(before) AS us FROM l)
SELECT symbol, count(*) FILTER (us > 300000000) AS n_gaps,
       coalesce(sum(us) FILTER (us > 300000000), 0) / 1e6 AS silent_seconds,
       first(before ORDER BY us DESC, before) FILTER (us > 300000000) AS longest_start,
       first(event_time ORDER BY us DESC, before) FILTER (us > 300000000) AS longest_end
FROM g GROUP BY symbol
"""
