"""Tumbling time bars and the views built on stored bars.

A bar is one symbol's ticks in an epoch-aligned window ``[start, start + width)``:
unweighted mean, lowest and highest price and tick count. NaN ranks above every
number, so a NaN price makes the mean and the maximum NaN and the minimum NaN
only when every price is. Empty windows give no bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.prices import round_half_even
from tidemark.schemas import BAR_COLUMNS, BAR_KEY

RECENT_BARS = 30
RECENT_BARS_GLOBAL = 10


def bar_aggregates() -> list[Column]:
    """The four bar statistics (partial-aggregatable, so skewed symbols are combined map-side)."""
    return [F.avg("price").alias("avg_price"), F.min("price").alias("min_price"),
            F.max("price").alias("max_price"), F.count(F.lit(1)).alias("n_ticks")]


def tumbling_bars(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Bars per symbol and window of ``width`` over the given ticks; every row counts.

    Works on batch and streaming input alike; on a stream, put a watermark on
    ``event_time`` first so closed windows are emitted once in append mode.
    """
    return (ticks.groupBy(F.window("event_time", width).alias("w"), F.col("symbol"))
            .agg(*bar_aggregates())
            .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_price", "min_price", "max_price", "n_ticks"))


def newest_bars(bars: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """Each symbol's ``n`` bars with the greatest window_start.

    ``row_number() <= n`` lets Spark apply the limit inside each map task
    before the shuffle (a group limit), so at most ``n`` rows per symbol and
    task move, however many bars a symbol has.
    """
    order = Window.partitionBy("symbol").orderBy(F.col("window_start").desc())
    return bars.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def recent_bars(bars: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """Each symbol's ``n`` newest stored bars, whatever their age; columns unchanged."""
    return newest_bars(bars, n).select("symbol", "window_start", "avg_price", "min_price",
                                       "max_price", "n_ticks")


def recent_bars_global(bars: DataFrame, n: int = RECENT_BARS_GLOBAL) -> DataFrame:
    """The ``n`` newest bars over all symbols; equal starts are ordered by symbol."""
    return bars.orderBy(F.col("window_start").desc(), F.col("symbol").asc()).limit(n)


def candles(bars: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """Candles from each symbol's ``n`` newest bars.

    close = mean, high = max, low = min and open = the previous bar's mean
    among those ``n`` (whatever the time gap); the oldest bar, or one whose
    predecessor's mean is null or NaN, opens at its close. The limit comes
    before the lag, so bars older than the ``n`` never feed an open.
    """
    recent = newest_bars(bars, n)
    previous = F.lag("avg_price").over(Window.partitionBy("symbol").orderBy("window_start"))
    return (recent.withColumn("_prev", previous)
            .select("symbol", "window_start",
                    F.when(F.col("_prev").isNull() | F.isnan("_prev"), F.col("avg_price"))
                    .otherwise(F.col("_prev")).alias("open"),
                    F.col("max_price").alias("high"), F.col("min_price").alias("low"),
                    F.col("avg_price").alias("close")))


def bar_detail(bars: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """Each symbol's ``n`` newest bars with prices rounded to two decimals, halves to even."""
    return recent_bars(bars, n).select(
        "symbol", "window_start",
        round_half_even("avg_price").alias("avg_price"),
        round_half_even("min_price").alias("min_price"),
        round_half_even("max_price").alias("max_price"), "n_ticks")


def missing_bars(candidates: DataFrame, stored: DataFrame, candidates_unique: bool = False) -> DataFrame:
    """Candidate bars whose ``(symbol, window_start)`` is not stored yet (one per key).

    Appending the result keeps the key unique; running again after the append
    gives nothing. ``candidates_unique`` skips collapsing candidates by key,
    for bars fresh from :func:`tumbling_bars`, which has one row per key.
    """
    fresh = candidates if candidates_unique else candidates.dropDuplicates(BAR_KEY)
    return fresh.join(stored.select(*BAR_KEY), BAR_KEY, "left_anti").select(*BAR_COLUMNS)


def backfill_bars(stored: DataFrame, computed: DataFrame, computed_unique: bool = False) -> DataFrame:
    """The bar table after adding computed bars for keys it lacks; stored rows always win."""
    return stored.select(*BAR_COLUMNS).unionByName(missing_bars(computed, stored, computed_unique))


def _same(a: Column, b: Column) -> Column:
    """Null equals null and NaN equals NaN."""
    return a.eqNullSafe(b)


def reconcile_bars(stored: DataFrame, computed: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Keys where stored and recomputed bars disagree.

    status is ``missing_stored`` (only computed has the key),
    ``missing_computed`` (only stored has it) or ``different`` (n_ticks,
    min_price or max_price differ, or avg_price differs by more than
    ``rel_tol`` relative; null equals null and NaN equals NaN).
    """
    s = stored.select(*BAR_KEY, *[F.col(c).alias(f"s_{c}") for c in
                                  ("avg_price", "min_price", "max_price", "n_ticks")],
                      F.lit(True).alias("_in_stored"))
    c = computed.select(*BAR_KEY, *[F.col(col).alias(f"c_{col}") for col in
                                    ("avg_price", "min_price", "max_price", "n_ticks")],
                        F.lit(True).alias("_in_computed"))
    joined = s.join(c, BAR_KEY, "full_outer")
    sa, ca = F.col("s_avg_price"), F.col("c_avg_price")
    finite = (F.abs(sa) < float("inf")) & (F.abs(ca) < float("inf"))  # NaN counts as larger
    avg_close = _same(sa, ca) | (finite & (F.abs(sa - ca) <= F.lit(rel_tol) * F.greatest(F.abs(sa), F.abs(ca))))
    differs = ~(_same(F.col("s_n_ticks"), F.col("c_n_ticks"))
                & _same(F.col("s_min_price"), F.col("c_min_price"))
                & _same(F.col("s_max_price"), F.col("c_max_price"))
                & F.coalesce(avg_close, F.lit(False)))
    status = (F.when(F.col("_in_stored").isNull(), F.lit("missing_stored"))
              .when(F.col("_in_computed").isNull(), F.lit("missing_computed"))
              .when(differs, F.lit("different")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*BAR_KEY, "status", F.col("s_n_ticks").alias("stored_n_ticks"),
                    F.col("c_n_ticks").alias("computed_n_ticks")))


# --- reference SQL (DuckDB dialect) -------------------------------------------
# Each statement states what the operator above returns, over the stored tables
# as views. Placeholder: {seconds}, the bar width.

BARS_SQL = """
SELECT symbol,
       to_timestamp((epoch_us(event_time) // ({seconds} * CAST(1000000 AS BIGINT))) * {seconds}) AS window_start,
       to_timestamp((epoch_us(event_time) // ({seconds} * CAST(1000000 AS BIGINT))) * {seconds} + {seconds}) AS window_end,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, count(*) AS n_ticks
FROM price_ticks GROUP BY ALL
"""

RECENT_BARS_SQL = """
SELECT symbol, window_start, avg_price, min_price, max_price, n_ticks FROM minute_bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) <= 30
"""

RECENT_BARS_GLOBAL_SQL = """
SELECT * FROM minute_bars ORDER BY window_start DESC, symbol LIMIT 10
"""

CANDLES_SQL = """
WITH r AS ({recent}),
l AS (SELECT *, lag(avg_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev FROM r)
SELECT symbol, window_start,
       CASE WHEN prev IS NULL OR isnan(prev) THEN avg_price ELSE prev END AS open,
       max_price AS high, min_price AS low, avg_price AS close
FROM l
""".replace("{recent}", RECENT_BARS_SQL)

BAR_DETAIL_SQL = """
SELECT symbol, window_start, round_even(avg_price * 100, 0) / 100 AS avg_price,
       round_even(min_price * 100, 0) / 100 AS min_price,
       round_even(max_price * 100, 0) / 100 AS max_price, n_ticks
FROM ({recent})
""".replace("{recent}", RECENT_BARS_SQL)

BAR_BACKFILL_SQL = """
WITH c AS ({bars})
SELECT symbol, window_start, window_end, avg_price, min_price, max_price, n_ticks FROM minute_bars
UNION ALL
SELECT c.* FROM c
WHERE NOT EXISTS (SELECT 1 FROM minute_bars m WHERE m.symbol = c.symbol AND m.window_start = c.window_start)
""".replace("{bars}", BARS_SQL.replace("{seconds}", "60"))

BAR_RECONCILE_SQL = """
WITH c AS ({bars}),
j AS (
  SELECT coalesce(s.symbol, c.symbol) AS symbol, coalesce(s.window_start, c.window_start) AS window_start,
         s.symbol IS NOT NULL AS in_s, c.symbol IS NOT NULL AS in_c,
         s.n_ticks AS stored_n_ticks, c.n_ticks AS computed_n_ticks,
         s.n_ticks IS NOT DISTINCT FROM c.n_ticks AND s.min_price IS NOT DISTINCT FROM c.min_price
         AND s.max_price IS NOT DISTINCT FROM c.max_price
         AND coalesce(s.avg_price IS NOT DISTINCT FROM c.avg_price
                      OR isfinite(s.avg_price) AND isfinite(c.avg_price) AND abs(s.avg_price - c.avg_price)
                         <= 1e-9 * greatest(abs(s.avg_price), abs(c.avg_price)), false) AS same
  FROM minute_bars s FULL OUTER JOIN c ON s.symbol = c.symbol AND s.window_start = c.window_start)
SELECT symbol, window_start,
       CASE WHEN NOT in_s THEN 'missing_stored' WHEN NOT in_c THEN 'missing_computed'
            ELSE 'different' END AS status,
       stored_n_ticks, computed_n_ticks
FROM j WHERE NOT (in_s AND in_c AND same)
""".replace("{bars}", BARS_SQL.replace("{seconds}", "60"))
