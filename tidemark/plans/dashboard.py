"""One consistent refresh of the price dashboard for all symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.prices import change_text, padded_bounds, percent_change, price_text
from tidemark.operators.analytics import (DEFAULT_LOOKBACK_MINUTES, PRICE_RANGE_SQL, PRICE_TREND_SQL,
                                          TICKER_SUMMARY_SQL, Instant, label_or_symbol, rising_flag,
                                          symbol_window_stats)


def dashboard_refresh(ticks: DataFrame, labels: DataFrame, as_of: Instant = None,
                      minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Ticker, trend and range for every symbol at one instant over one snapshot.

    All per-symbol figures come from a single hash aggregation of the tick
    table; ``last_update`` is a scalar subquery reading only ``event_time``. Trend and range are null for a symbol without a
    tick in the look-back.
    """
    stats = symbol_window_stats(ticks, as_of, minutes)
    lower, upper = padded_bounds("lo", "hi")
    rows = stats.select(
        "symbol",
        price_text("price").alias("price_text"),
        change_text(percent_change("price", "ref_price"), minutes).alias("change_text"),
        F.when(F.col("n_window") > 0, rising_flag("first_price", "last_price")).alias("rising"),
        lower.alias("lower_bound"), upper.alias("upper_bound"),
        ticks.agg(F.max("event_time")).scalar().alias("last_update"))
    return label_or_symbol(labels, rows).select(
        "symbol", "label", "price_text", "change_text", "rising", "lower_bound", "upper_bound",
        "last_update")



# Reference SQL (DuckDB dialect) for :func:`dashboard_refresh` over the stored
# tables as views. Placeholders: {as_of} (UTC text), {minutes}.
DASHBOARD_REFRESH_SQL = """
WITH summary AS ({summary}), trend AS ({trend}), rng AS ({range})
SELECT s.symbol, s.label, s.price_text, s.change_text, t.rising, r.lower_bound, r.upper_bound,
       (SELECT max(event_time) FROM price_ticks) AS last_update
FROM summary s LEFT JOIN trend t USING (symbol) LEFT JOIN rng r USING (symbol)
""".replace("{summary}", TICKER_SUMMARY_SQL).replace("{trend}", PRICE_TREND_SQL).replace(
    "{range}", PRICE_RANGE_SQL)
