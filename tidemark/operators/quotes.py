"""Landed quote replies to tick messages and topic records.

A reply of the exchange's price endpoint is a JSON array of
``{"symbol", "price"}`` with prices as text. Replies are flattened, prices
parsed, quotes filtered to the polling watchlist's symbols and encoded as
keyed JSON tick records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.codecs import encode_message, json_string, json_value, only_json_value, symbol_key
from tidemark.operators import analytics as _analytics
from tidemark.functions.prices import parse_price
from tidemark.functions.timefmt import epoch_millis, iso_text
from tidemark.sources.tables import spread_input

FEED_SOURCE = "tickerfeed"


def _with_items(responses: DataFrame, *columns: str) -> DataFrame:
    """Replies with ``items``: the elements of the body, null if it is not one complete JSON array.

    The parse sits in a generator, so later filters on the items do not repeat it.
    """
    body = F.when(F.col("status") == 200, F.col("body"))
    parsed = spread_input(responses).select(*columns, F.explode(F.array(only_json_value(body, "variant"))).alias("_b"))
    return parsed.select(*columns, F.try_variant_get(json_value("_b"), "$", "array<variant>").alias("items"))


def quote_response_errors(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replies that yield no quote, with the first reason that applies.

    Every reply is either here or flattened. ``keep`` names reply columns to carry along.
    """
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(F.coalesce("body", F.lit("")) == "", F.lit("no_body"))
              .when(F.col("items").isNull(), F.lit("not_quote_array"))
              .when(F.size("items") == 0, F.lit("empty_array")))
    return (_with_items(responses, "response_id", "status", "body", *keep).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("response_id", "status", "reason", *keep))


def flatten_quotes(responses: DataFrame) -> DataFrame:
    """One row per element of each quote-carrying reply, prices kept as sent.

    pos is the element's 0-based place; symbol has JSON escapes decoded and nothing else
    changed, and is null when absent or not a string; price_text is null when absent or JSON
    null. An element that is no object has neither. A truncated, followed-up or non-array
    body and an empty array give no rows.
    """
    def field(name: str) -> Column:
        return F.try_variant_get("q", f"$.{name}", "variant")

    columns = ["response_id", "watchlist_id", "fetched_at"]
    return (_with_items(responses, *columns).select(*columns, F.posexplode("items").alias("pos", "q"))
            .select("response_id", F.col("pos").cast("int").alias("pos"), "watchlist_id", "fetched_at",
                    json_string(field("symbol")).alias("symbol"),
                    json_string(field("price"), numbers=True).alias("price_text")))


def normalize_quotes(flat: DataFrame) -> DataFrame:
    """Flattened quotes as tick messages: numeric price, constant source, times of the reply.

    The instant is the reply's ``fetched_at``, not the run's clock, so reruns
    give equal rows. Quotes with an unreadable price keep a null price.
    """
    return flat.select("response_id", "pos", "watchlist_id", "fetched_at", "symbol", "price_text",
                       parse_price("price_text").alias("price"),
                       F.lit(FEED_SOURCE).alias("source"),
                       iso_text("fetched_at").alias("event_time"),
                       epoch_millis("fetched_at").alias("ingest_ts"))


def quote_rejects(normalized: DataFrame) -> DataFrame:
    """Quotes dropped for a missing symbol or an unreadable price, with the original text."""
    reason = (F.when(F.col("symbol").isNull(), F.lit("missing_symbol"))
              .when(F.col("price").isNull(), F.lit("bad_price")))
    return (normalized.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "pos", "price_text", "reason"))


def parse_watchlists(watchlists: DataFrame) -> DataFrame:
    """Each watchlist's comma-separated text as clean upper-case symbols.

    Items are trimmed of surrounding white space and upper-cased; blanks are
    dropped. One row per watchlist and distinct symbol, pos being the 0-based
    place of its first occurrence among the kept items.
    """
    items = F.transform(F.split(F.coalesce(F.col("symbols"), F.lit("")), ","),
                        lambda x: F.upper(F.regexp_replace(x, r"^\s+|\s+$", "")))
    kept = F.filter(items, lambda x: x != "")
    return (watchlists.select("watchlist_id", F.posexplode(kept).alias("pos", "symbol"))
            .groupBy("watchlist_id", "symbol").agg(F.min("pos").cast("int").alias("pos")))


def filter_to_watchlist(normalized: DataFrame, watch_symbols: DataFrame) -> DataFrame:
    """Quotes whose symbol is, exactly, one of the polling watchlist's symbols.

    The watchlist side has one row per (watchlist, symbol) of a configuration
    table, so Spark's size check normally broadcasts it.
    """
    allowed = watch_symbols.select("watchlist_id", "symbol")
    return normalized.join(allowed, ["watchlist_id", "symbol"], "left_semi")


def encode_ticks(normalized: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """Quotes with a symbol and a price as topic records: UTF-8 symbol key, JSON value.

    ``keep_order_columns`` also keeps ``fetched_at``, which orders a key's
    records when they are published.
    """
    extra = ["fetched_at"] if keep_order_columns else []
    return (normalized.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
            .select("response_id", "pos", symbol_key("symbol").alias("key"),
                    encode_message().alias("value"), *extra))


def poll_records(responses: DataFrame, watchlists: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """Landed replies as keyed tick records, keeping only each watchlist's own symbols."""
    normalized = normalize_quotes(flatten_quotes(responses))
    return encode_ticks(filter_to_watchlist(normalized, parse_watchlists(watchlists)), keep_order_columns)


# --- reference SQL (DuckDB dialect) -------------------------------------------
# Each statement states what the operator above returns, over the stored tables
# as views.

WATCHLIST_PARSE_SQL = """
WITH kept AS (
  SELECT watchlist_id,
         list_filter(list_transform(string_split(coalesce(symbols, ''), ','),
                                    lambda x: upper(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
                     lambda x: x <> '') AS items
  FROM watchlists),
pos AS (SELECT watchlist_id, unnest(items) AS symbol, unnest(range(CAST(len(items) AS BIGINT))) AS pos FROM kept)
SELECT watchlist_id, symbol, CAST(min(pos) AS INTEGER) AS pos FROM pos GROUP BY watchlist_id, symbol
"""

QUOTE_ERRORS_SQL = """
SELECT response_id, status,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'not_quote_array'
            WHEN json_array_length(body) = 0 THEN 'empty_array' END AS reason
FROM quote_responses
WHERE status <> 200 OR body IS NULL OR body = '' OR NOT json_valid(body)
      OR json_type(body) <> 'ARRAY' OR json_array_length(body) = 0
"""

QUOTE_FLATTEN_SQL = """
WITH r AS (
  SELECT * FROM quote_responses
  WHERE status = 200 AND body IS NOT NULL AND body <> '' AND json_valid(body)
        AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0),
e AS (
  SELECT response_id, watchlist_id, fetched_at,
         unnest(from_json(body, '["json"]')) AS el, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM r)
SELECT response_id, CAST(pos AS INTEGER) AS pos, watchlist_id, fetched_at,
       CASE WHEN json_type(el, '$.symbol') = 'VARCHAR' THEN el ->> 'symbol' END AS symbol, el ->> 'price' AS price_text
FROM e
"""

NORMALIZED_QUOTE_ROWS_SQL = """
WITH f AS ({flatten})
SELECT response_id, pos, watchlist_id, symbol, price_text,
       CASE WHEN regexp_full_match(price_text,
              '\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:infinity)|(?i:nan))\\s*')
            THEN TRY_CAST(trim(price_text) AS DOUBLE) END AS price,
       'tickerfeed' AS source,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS event_time,
       epoch_us(fetched_at) // 1000 AS ingest_ts
FROM f
""".replace("{flatten}", QUOTE_FLATTEN_SQL)

QUOTE_NORMALIZE_SQL = """
SELECT response_id, pos, symbol, price, source, event_time, ingest_ts FROM ({rows})
""".replace("{rows}", NORMALIZED_QUOTE_ROWS_SQL)

WATCHLIST_FILTER_SQL = """
WITH n AS ({normalize}), w AS ({parse})
SELECT response_id, pos, symbol, price FROM n
WHERE EXISTS (SELECT 1 FROM w WHERE w.watchlist_id = n.watchlist_id AND w.symbol = n.symbol)
""".replace("{normalize}", NORMALIZED_QUOTE_ROWS_SQL).replace("{parse}", WATCHLIST_PARSE_SQL)

QUOTE_REJECTS_SQL = """
WITH n AS ({normalize})
SELECT response_id, pos, price_text,
       CASE WHEN symbol IS NULL THEN 'missing_symbol' ELSE 'bad_price' END AS reason
FROM n WHERE symbol IS NULL OR price IS NULL
""".replace("{normalize}", NORMALIZED_QUOTE_ROWS_SQL)

WATCHLIST_FRESHNESS_SQL = _analytics.WATCHLIST_FRESHNESS_SQL.replace("{watchlist_parse}", WATCHLIST_PARSE_SQL)
