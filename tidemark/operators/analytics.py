"""Dashboard analytics over stored ticks: look-backs, latest and reference prices,
percent change, trend, range, freshness.

Every operator takes one ``as_of`` instant and works on all symbols at once, so
a refresh sees one snapshot. Look-backs use a strict lower bound
``event_time > as_of - m minutes`` and no upper bound: future-dated ticks count.
Ties on ``event_time`` are broken by ``id``. Per-symbol figures are computed
with aggregates (partial on the map side, then merged), never with a full
per-symbol sort, so a symbol holding a large share of the ticks does not
become one huge task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.prices import change_text, padded_bounds, percent_change, price_text
from tidemark.functions.timefmt import instant, minutes_before, tick_order
from tidemark.operators.ordering import with_text_position

DEFAULT_LOOKBACK_MINUTES = 10
FRESHNESS_MINUTES = 5

Instant = str | dt.datetime | None


def check_minutes(minutes: int) -> int:
    """Look-backs are whole minutes from 1 to 60."""
    if not isinstance(minutes, int) or not 1 <= minutes <= 60:
        raise ValueError(f"look-back must be a whole number of minutes from 1 to 60, got {minutes!r}")
    return minutes


def in_lookback(as_of: Instant, minutes: int) -> Column:
    """``event_time > as_of - m minutes``: strict lower bound, no upper bound."""
    return F.col("event_time") > minutes_before(instant(as_of), minutes)


def lookback_filter(ticks: DataFrame, as_of: Instant = None,
                    minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Stored ticks inside the look-back; all columns unchanged, copies kept.

    The bound is a constant after folding, so it reaches the Parquet scan as a
    pushed filter and skips row groups outside the window.
    """
    return ticks.where(in_lookback(as_of, check_minutes(minutes)))


def price_history(ticks: DataFrame, symbol: str, as_of: Instant = None,
                  minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """One symbol's ticks in the look-back, oldest first; the symbol matches exactly."""
    return (lookback_filter(ticks, as_of, minutes)
            .where(F.col("symbol") == F.lit(symbol))
            .select("id", "event_time", "price")
            .orderBy("event_time", "id"))


def price_history_all(ticks: DataFrame, as_of: Instant = None,
                      minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Every symbol's ticks in the look-back, for a grid of charts, in one pass.

    Ordered by symbol, then event_time, then id; the global sort is
    range-partitioned, so a symbol with a large share of the ticks is spread
    over several tasks.
    """
    return (lookback_filter(ticks, as_of, minutes)
            .select("symbol", "id", "event_time", "price")
            .orderBy("symbol", "event_time", "id"))


def _order_key() -> Column:
    """Order of ticks within a symbol: event_time, then id (one fixed-width key)."""
    return tick_order("event_time", "id")


def latest_price(ticks: DataFrame) -> DataFrame:
    """The newest tick of every symbol over all history (greatest event_time, then id)."""
    key = F.col("_order")
    return (ticks.withColumn("_order", _order_key()).groupBy("symbol")
            .agg(F.max_by("price", key).alias("price"), F.max_by("event_time", key).alias("event_time"),
                 F.max_by("id", key).alias("id")))


def reference_price(ticks: DataFrame, as_of: Instant = None,
                    minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Each symbol's first tick inside the look-back (not the last one before it)."""
    key = F.col("_order")
    return (lookback_filter(ticks, as_of, minutes).withColumn("_order", _order_key()).groupBy("symbol")
            .agg(F.min_by("price", key).alias("ref_price"), F.min_by("event_time", key).alias("ref_time")))


def symbol_window_stats(ticks: DataFrame, as_of: Instant = None,
                        minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """One pass over all ticks: per symbol the latest tick and the look-back figures.

    Columns: symbol, price (latest), event_time (latest), id (latest),
    ref_price, first_price, last_price, lo, hi, n_window. Look-back columns are
    null for a symbol without ticks in the look-back. One aggregation, so one
    shuffle of partial aggregates, replaces a join of two per-symbol results.
    """
    inside = F.col("_inside")
    key = F.col("_order")
    window_key = F.when(inside, key)
    window_price = F.when(inside, F.col("price"))
    keyed = ticks.withColumn("_order", _order_key()).withColumn(
        "_inside", in_lookback(as_of, check_minutes(minutes)))
    return (keyed.groupBy("symbol").agg(
        F.max_by("price", key).alias("price"), F.max_by("event_time", key).alias("event_time"),
        F.max_by("id", key).alias("id"),
        F.min_by(F.col("price"), window_key).alias("first_price"),
        F.max_by(F.col("price"), window_key).alias("last_price"),
        F.min(window_price).alias("lo"),
        F.coalesce(F.max(F.when(inside & ~F.isnan("price"), F.col("price"))),
                   F.max(window_price)).alias("hi"),
        F.count(window_price).alias("n_window"))
        .select("symbol", "price", "event_time", "id",
                F.col("first_price").alias("ref_price"), "first_price", "last_price",
                "lo", "hi", "n_window"))


def price_change(ticks: DataFrame, as_of: Instant = None,
                 minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Latest price per symbol with its look-back reference price and percent change.

    Every symbol is kept; the reference is null when the symbol has no tick in
    the look-back, and the change is null for a null or zero reference.
    """
    stats = symbol_window_stats(ticks, as_of, minutes)
    return stats.select("symbol", "price", "ref_price",
                        percent_change("price", "ref_price").alias("change_pct"))


def attach_reference(latest: DataFrame, reference: DataFrame) -> DataFrame:
    """Latest prices left-joined to reference prices, with the percent change.

    For callers that already hold both per-symbol frames; :func:`price_change`
    computes the same rows from the ticks in one aggregation.
    """
    joined = latest.select("symbol", "price").join(reference.select("symbol", "ref_price"), "symbol", "left")
    return joined.select("symbol", "price", "ref_price", percent_change("price", "ref_price").alias("change_pct"))


def label_or_symbol(labels: DataFrame, rows: DataFrame) -> DataFrame:
    """Attach the display label of the exact symbol, falling back to the symbol itself."""
    named = labels.select(F.col("symbol").alias("_label_symbol"), F.col("label").alias("_label"))
    return (rows.join(named, rows["symbol"] == named["_label_symbol"], "left")
            .withColumn("label", F.coalesce(F.col("_label"), F.col("symbol")))
            .drop("_label_symbol", "_label"))


def ticker_summary(ticks: DataFrame, labels: DataFrame, as_of: Instant = None,
                   minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Display row per symbol: label, ``1,234.50`` price text and ``+1.25% (10m)`` change text."""
    change = price_change(ticks, as_of, minutes)
    return (label_or_symbol(labels, change)
            .select("symbol", "label", price_text("price").alias("price_text"),
                    change_text("change_pct", minutes).alias("change_text")))


def rising_flag(first: Column | str, last: Column | str) -> Column:
    """``last >= first``; flat counts as rising, and a NaN on either side is not rising."""
    f = F.col(first) if isinstance(first, str) else first
    lst = F.col(last) if isinstance(last, str) else last
    return ~F.isnan(f) & ~F.isnan(lst) & (lst >= f)


def price_trend(ticks: DataFrame, as_of: Instant = None,
                minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Whether each symbol's price rose over the look-back (last tick at least the first)."""
    key = F.col("_order")
    return (lookback_filter(ticks, as_of, minutes).withColumn("_order", _order_key()).groupBy("symbol")
            .agg(F.min_by("price", key).alias("first_price"), F.max_by("price", key).alias("last_price"))
            .withColumn("rising", rising_flag("first_price", "last_price")))


def price_range(ticks: DataFrame, as_of: Instant = None,
                minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Low and high per symbol in the look-back (NaN ignored unless all are NaN), with padded bounds."""
    ranged = (lookback_filter(ticks, as_of, minutes).groupBy("symbol")
              .agg(F.min("price").alias("lo"),
                   F.coalesce(F.max(F.when(~F.isnan("price"), F.col("price"))), F.max("price")).alias("hi")))
    lower, upper = padded_bounds("lo", "hi")
    return ranged.select("symbol", "lo", "hi", lower.alias("lower_bound"), upper.alias("upper_bound"))


def last_update(ticks: DataFrame) -> DataFrame:
    """One row: the newest event time over all ticks; null for an empty table."""
    return ticks.agg(F.max("event_time").alias("last_update"))


def symbol_list(ticks: DataFrame) -> DataFrame:
    """Distinct symbols with their 1-based place in ascending byte order; empty means no data."""
    return with_text_position(ticks.select("symbol").distinct(), "symbol", "pos")


def freshness(ticks: DataFrame, as_of: Instant = None, minutes: int = FRESHNESS_MINUTES) -> DataFrame:
    """One row: ticks of every symbol in the last ``minutes`` (no upper bound), and whether any arrived."""
    recent = ticks.where(in_lookback(as_of, minutes))
    return (recent.agg(F.count(F.lit(1)).alias("n_recent"))
            .withColumn("is_fresh", F.col("n_recent") > 0))


class StaleDataError(RuntimeError):
    """Raised by a health check when no tick arrived within the threshold."""


def enforce_freshness(check: DataFrame, minutes: int = FRESHNESS_MINUTES) -> int:
    """Run a freshness check; return the recent count, or fail when it is zero."""
    row = check.first()
    if row is None or not row["is_fresh"]:
        raise StaleDataError(f"no data arrived in the last {minutes} minutes")
    return int(row["n_recent"])


def symbol_freshness(ticks: DataFrame, as_of: Instant = None,
                     minutes: int = FRESHNESS_MINUTES) -> DataFrame:
    """Per symbol: newest event time, ticks in the last ``minutes`` and a freshness flag."""
    recent = F.when(in_lookback(as_of, minutes), F.lit(1))
    return (ticks.groupBy("symbol")
            .agg(F.max("event_time").alias("last_event_time"), F.count(recent).alias("n_recent"))
            .withColumn("is_fresh", F.col("n_recent") > 0))


def watchlist_freshness(watch_symbols: DataFrame, ticks: DataFrame, as_of: Instant = None,
                        minutes: int = FRESHNESS_MINUTES) -> DataFrame:
    """Per watchlist symbol, how many ticks it got in the last ``minutes``.

    Recent ticks are counted per symbol first (one row per symbol), then joined
    to the watchlist entries, so the join never sees raw ticks.
    """
    counts = (ticks.where(in_lookback(as_of, minutes)).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("_n")))
    return (watch_symbols.select("watchlist_id", "symbol").join(counts, "symbol", "left")
            .select("watchlist_id", "symbol", F.coalesce("_n", F.lit(0)).cast("long").alias("n_recent"))
            .withColumn("is_fresh", F.col("n_recent") > 0))


# Parameterised text of the dashboard's history query; values are bound by name.
HISTORY_QUERY = """
SELECT id, event_time, price
FROM price_ticks
WHERE symbol = :s AND event_time > :as_of - make_dt_interval(0, 0, :m)
ORDER BY event_time, id
"""


def run_named_query(ticks: DataFrame, bars: DataFrame, text: str, args: dict) -> DataFrame:
    """Run SQL over the stored tick and bar tables with named bind values.

    The tables are visible as ``price_ticks`` and ``minute_bars``. Values are
    bound, never spliced into the text, so a value holding quotes or SQL only
    ever matches itself.
    """
    spark = ticks.sparkSession
    ticks.createOrReplaceTempView("price_ticks")
    bars.createOrReplaceTempView("minute_bars")
    return spark.sql(text, args=args)


# --- reference SQL (DuckDB dialect) -------------------------------------------
# Each statement states what the operator above returns, over the stored tables
# as views. Placeholders: {as_of} (UTC text), {minutes}, {symbol}.

LOOKBACK_SQL = """
SELECT * FROM price_ticks
WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL ({minutes}) MINUTE
"""

PRICE_HISTORY_SQL = """
SELECT id, event_time, price FROM price_ticks
WHERE symbol = '{symbol}' AND event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL ({minutes}) MINUTE
ORDER BY event_time, id
"""

PRICE_HISTORY_ALL_SQL = """
SELECT symbol, id, event_time, price FROM price_ticks
WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL ({minutes}) MINUTE
ORDER BY symbol, event_time, id
"""

LATEST_PRICE_SQL = """
SELECT DISTINCT ON (symbol) symbol, price, event_time, id
FROM price_ticks ORDER BY symbol, event_time DESC, id DESC
"""

REFERENCE_PRICE_SQL = """
SELECT DISTINCT ON (symbol) symbol, price AS ref_price, event_time AS ref_time
FROM price_ticks
WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL ({minutes}) MINUTE
ORDER BY symbol, event_time, id
"""

PRICE_CHANGE_SQL = """
WITH latest AS ({latest}), ref AS ({reference})
SELECT l.symbol, l.price, r.ref_price,
       CASE WHEN r.ref_price = 0 THEN NULL ELSE (l.price - r.ref_price) / r.ref_price * 100 END AS change_pct
FROM latest l LEFT JOIN ref r USING (symbol)
""".replace("{latest}", LATEST_PRICE_SQL).replace("{reference}", REFERENCE_PRICE_SQL)

TICKER_SUMMARY_SQL = """
WITH change AS ({change})
SELECT c.symbol, coalesce(l.label, c.symbol) AS label,
       format('{{:,.2f}}', c.price) AS price_text,
       CASE WHEN c.change_pct IS NULL THEN NULL
            ELSE format('{{:+.2f}}', c.change_pct) || '% ({minutes}m)' END AS change_text
FROM change c LEFT JOIN coin_labels l ON l.symbol = c.symbol
""".replace("{change}", PRICE_CHANGE_SQL)

PRICE_TREND_SQL = """
WITH w AS (SELECT * FROM price_ticks
           WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL ({minutes}) MINUTE),
first AS (SELECT DISTINCT ON (symbol) symbol, price AS first_price FROM w ORDER BY symbol, event_time, id),
last AS (SELECT DISTINCT ON (symbol) symbol, price AS last_price FROM w
         ORDER BY symbol, event_time DESC, id DESC)
SELECT symbol, first_price, last_price,
       NOT isnan(first_price) AND NOT isnan(last_price) AND last_price >= first_price AS rising
FROM first JOIN last USING (symbol)
"""

PRICE_RANGE_SQL = """
WITH r AS (
  SELECT symbol, min(price) AS lo,
         coalesce(max(price) FILTER (WHERE NOT isnan(price)), max(price)) AS hi
  FROM price_ticks
  WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL ({minutes}) MINUTE
  GROUP BY symbol),
p AS (SELECT *, CASE WHEN (hi - lo) * 0.15 = 0 THEN hi * 0.001 ELSE (hi - lo) * 0.15 END AS pad FROM r)
SELECT symbol, lo, hi, lo - pad AS lower_bound, hi + pad AS upper_bound FROM p
"""

LAST_UPDATE_SQL = "SELECT max(event_time) AS last_update FROM price_ticks"

SYMBOL_LIST_SQL = """
SELECT symbol, row_number() OVER (ORDER BY symbol) AS pos
FROM (SELECT DISTINCT symbol FROM price_ticks)
"""

FRESHNESS_SQL = """
SELECT count(*) AS n_recent, count(*) > 0 AS is_fresh FROM price_ticks
WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL 5 MINUTE
"""

SYMBOL_FRESHNESS_SQL = """
SELECT symbol, max(event_time) AS last_event_time,
       count(*) FILTER (WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL 5 MINUTE) AS n_recent,
       count(*) FILTER (WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL 5 MINUTE) > 0 AS is_fresh
FROM price_ticks GROUP BY symbol
"""

WATCHLIST_FRESHNESS_SQL = """
WITH recent AS (
  SELECT symbol, count(*) AS n FROM price_ticks
  WHERE event_time > TIMESTAMPTZ '{as_of}+00' - INTERVAL 5 MINUTE GROUP BY symbol),
w AS ({watchlist_parse})
SELECT w.watchlist_id, w.symbol, coalesce(r.n, 0) AS n_recent, coalesce(r.n, 0) > 0 AS is_fresh
FROM w LEFT JOIN recent r USING (symbol)
"""


# A tick stored more than this long after its event time counts as stored late.
LATE_STORE_SECONDS = 60


def store_delays(ticks: DataFrame, late_seconds: int = LATE_STORE_SECONDS) -> DataFrame:
    """Per symbol, how long ticks took from their event time to the tick table.

    delay = processed_at - event_time in seconds, over ticks with a load time.
    Quantiles are approximate (a fixed-size sketch per symbol, merged map-side),
    so a symbol with a large share of the ticks costs no more memory than any
    other. Columns: symbol, n_ticks, n_stored, p50_delay_s, p99_delay_s,
    max_delay_s, n_stored_late (delay above ``late_seconds``) and n_future
    (event time after the load time).
    """
    delay = (F.unix_micros("processed_at") - F.unix_micros("event_time")) / F.lit(1e6)
    with_delay = ticks.withColumn("_delay", delay)
    quantiles = F.percentile_approx("_delay", [0.5, 0.99], 10000)
    return (with_delay.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.count("_delay").alias("n_stored"),
        quantiles.alias("_q"), F.max("_delay").alias("max_delay_s"),
        F.count(F.when(F.col("_delay") > late_seconds, F.lit(1))).alias("n_stored_late"),
        F.count(F.when(F.col("_delay") < 0, F.lit(1))).alias("n_future"))
        .select("symbol", "n_ticks", "n_stored", F.col("_q")[0].alias("p50_delay_s"),
                F.col("_q")[1].alias("p99_delay_s"), "max_delay_s", "n_stored_late", "n_future"))
