"""The job catalogue: each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` holds the stored tables as ``{name}.parquet``: ``price_records``
(topic records), ``price_ticks`` (tick table), ``minute_bars`` (bar table),
``quote_responses`` (landed replies), ``watchlists`` and ``coin_labels``.

Dashboard jobs report as of ``REPORT_AS_OF`` with the dashboard's default
10-minute look-back; call the operators directly for other instants (``None``
means the current time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timefmt import instant
from tidemark.operators import analytics, bars, comparison, market, quotes, records
from tidemark.plans.dashboard import dashboard_refresh
from tidemark.schemas import TICK_COLUMNS, TICK_SCHEMA
from tidemark.session import run_folder
from tidemark.sinks.export import day_files_at, export_inserted, exported_ticks
from tidemark.sinks.keyed import ParquetTable, append_new_rows
from tidemark.sinks.lake import read_lake
from tidemark.sinks.retention import trim_ticks
from tidemark.sinks.topic import publish_to_folder, topic_folder
from tidemark.sources.tables import read_table, spread_input
from tidemark.sources.topic import folder_records, folder_responses
from tidemark.streaming.alerts import alert_table_at, start_jump_alerts
from tidemark.streaming.ingest import DRAIN, write_lake_batch, write_tick_batch
from tidemark.streaming.live import feed_gap_table_at, start_feed_gaps
from tidemark.streaming.pipeline import IngestPipeline
from tidemark.streaming.recovery import reprocess_rejects
from tidemark.streaming.quotes import ingest_replies, quote_tables, start_quote_ingest

# The instant the catalogue's dashboard and freshness jobs report as of (UTC).
REPORT_AS_OF = "2026-05-17 12:00:00"
REPORT_MINUTES = analytics.DEFAULT_LOOKBACK_MINUTES
# The symbol the price-history jobs chart.
REPORT_SYMBOL = "ORBUSDT"
# Load instant stamped on rows by the catalogue's load jobs.
LOAD_INSTANT = "2026-05-18 00:00:00"


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_bars")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_records")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_responses")


# --- dashboard analytics over the tick table --------------------------------

def lookback_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ticks in the look-back before the report instant."""
    return analytics.lookback_filter(_ticks(spark, data_dir), REPORT_AS_OF, REPORT_MINUTES)


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report symbol's ticks in the look-back, oldest first."""
    return analytics.price_history(_ticks(spark, data_dir), REPORT_SYMBOL, REPORT_AS_OF, REPORT_MINUTES)


def price_history_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's ticks in the look-back, ordered for a chart grid."""
    return analytics.price_history_all(_ticks(spark, data_dir), REPORT_AS_OF, REPORT_MINUTES)


def latest_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest tick of every symbol."""
    return analytics.latest_price(_ticks(spark, data_dir))


def reference_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First tick of each symbol inside the look-back."""
    return analytics.reference_price(_ticks(spark, data_dir), REPORT_AS_OF, REPORT_MINUTES)


def price_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price, reference price and percent change per symbol."""
    return analytics.price_change(_ticks(spark, data_dir), REPORT_AS_OF, REPORT_MINUTES)


def ticker_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display rows of the ticker strip."""
    return analytics.ticker_summary(_ticks(spark, data_dir), read_table(spark, data_dir, "coin_labels"),
                                    REPORT_AS_OF, REPORT_MINUTES)


def price_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each symbol rose over the look-back."""
    return analytics.price_trend(_ticks(spark, data_dir), REPORT_AS_OF, REPORT_MINUTES)


def price_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, high and padded chart bounds per symbol."""
    return analytics.price_range(_ticks(spark, data_dir), REPORT_AS_OF, REPORT_MINUTES)


def last_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest event time in the tick table."""
    return analytics.last_update(_ticks(spark, data_dir))


def symbol_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols in ascending order."""
    return analytics.symbol_list(_ticks(spark, data_dir))


def sql_named_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's history query as SQL text with values bound by name."""
    as_of = spark.range(1).select(instant(REPORT_AS_OF).alias("t")).first()["t"]
    return analytics.run_named_query(_ticks(spark, data_dir), _bars(spark, data_dir),
                                     analytics.HISTORY_QUERY,
                                     {"s": REPORT_SYMBOL, "m": REPORT_MINUTES, "as_of": as_of})


def freshness_health_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of the last 5 minutes; fails when there are none."""
    check = analytics.freshness(_ticks(spark, data_dir), REPORT_AS_OF)
    analytics.enforce_freshness(check)
    return check


def symbol_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest tick time and recent-tick count per symbol."""
    return analytics.symbol_freshness(_ticks(spark, data_dir), REPORT_AS_OF)


def watchlist_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-tick count per watchlist symbol."""
    watch = quotes.parse_watchlists(read_table(spark, data_dir, "watchlists"))
    return analytics.watchlist_freshness(watch, _ticks(spark, data_dir), REPORT_AS_OF)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker, trend and range for every symbol in one pass."""
    return dashboard_refresh(_ticks(spark, data_dir), read_table(spark, data_dir, "coin_labels"),
                             REPORT_AS_OF, REPORT_MINUTES)


# --- bars ------------------------------------------------------------------

def bars_1min_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute bars over every stored tick."""
    return bars.tumbling_bars(_ticks(spark, data_dir), "1 minute")


def bars_1hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-hour bars over every stored tick."""
    return bars.tumbling_bars(_ticks(spark, data_dir), "1 hour")


def recent_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's 30 newest stored bars."""
    return bars.recent_bars(_bars(spark, data_dir))


def recent_bars_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 newest stored bars overall."""
    return bars.recent_bars_global(_bars(spark, data_dir))


def candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles from each symbol's 30 newest bars."""
    return bars.candles(_bars(spark, data_dir))


def bar_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's 30 newest bars rounded for display."""
    return bars.bar_detail(_bars(spark, data_dir))


def bar_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table completed with bars recomputed from stored ticks."""
    return bars.backfill_bars(_bars(spark, data_dir), bars.tumbling_bars(_ticks(spark, data_dir)),
                              computed_unique=True)


def bar_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where stored and recomputed bars disagree."""
    return bars.reconcile_bars(_bars(spark, data_dir), bars.tumbling_bars(_ticks(spark, data_dir)))


def bar_replay_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars rebuilt from the topic that the bar table does not hold yet."""
    valid, _ = records.split_ticks(spread_input(_records(spark, data_dir)))
    rebuilt = bars.tumbling_bars(records.unique_ticks(valid))
    return bars.missing_bars(rebuilt, _bars(spark, data_dir), candidates_unique=True)


# --- topic records and stored ticks ----------------------------------------

def topic_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records as text for inspection."""
    return records.topic_records(_records(spark, data_dir))


def tick_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's message fields with its stable id."""
    return records.decode_ticks(spread_input(_records(spark, data_dir)))


def tick_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ticks with a symbol and a price, timed by ingest_ts."""
    return records.clean_ticks(records.decode_ticks(_records(spark, data_dir)))


def tick_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are not valid ticks, with the reason."""
    return records.split_ticks(_records(spark, data_dir))[1]


def tick_audit_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable id and load instant per record position."""
    return records.audit_columns(_records(spark, data_dir), LOAD_INSTANT)


def stored_tick_replays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ticks that replayed writes duplicated."""
    return records.stored_tick_replays(_ticks(spark, data_dir))


def topic_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries and producer retries per topic partition."""
    return records.topic_duplicate_report(_records(spark, data_dir))


def topic_inspect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record with its decoded message and its fate at ingestion."""
    return records.inspect_topic(_records(spark, data_dir))


def ohlc_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close per symbol."""
    return market.daily_ohlc(_ticks(spark, data_dir))


def feed_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past feed outages per symbol."""
    return market.feed_gaps(_ticks(spark, data_dir))


def price_jump_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars whose mean jumps by 5 percent or more against the symbol's previous bar."""
    return market.price_jumps(_bars(spark, data_dir))


def return_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly returns for pairs of symbols."""
    return comparison.return_correlation(_ticks(spark, data_dir))


# --- quote polling ----------------------------------------------------------

def quote_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quote of every quote-carrying reply."""
    return quotes.flatten_quotes(_responses(spark, data_dir)).select(
        "response_id", "pos", "watchlist_id", "fetched_at", "symbol", "price_text")


def quote_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened quotes as tick messages."""
    return quotes.normalize_quotes(quotes.flatten_quotes(_responses(spark, data_dir))).select(
        "response_id", "pos", "symbol", "price", "source", "event_time", "ingest_ts")


def watchlist_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean symbols of every watchlist."""
    return quotes.parse_watchlists(read_table(spark, data_dir, "watchlists"))


def watchlist_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose symbol belongs to the polling watchlist."""
    normalized = quotes.normalize_quotes(quotes.flatten_quotes(_responses(spark, data_dir)))
    watch = quotes.parse_watchlists(read_table(spark, data_dir, "watchlists"))
    return quotes.filter_to_watchlist(normalized, watch).select("response_id", "pos", "symbol", "price")


def quote_price_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled quote against the tick table's price at that moment."""
    normalized = quotes.normalize_quotes(quotes.flatten_quotes(_responses(spark, data_dir))).where("price is not null")
    watch = quotes.parse_watchlists(read_table(spark, data_dir, "watchlists"))
    return comparison.check_quotes(quotes.filter_to_watchlist(normalized, watch), _ticks(spark, data_dir))


def quote_response_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that carry no quotes, with the reason."""
    return quotes.quote_response_errors(_responses(spark, data_dir))


def quote_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes dropped for a missing symbol or an unreadable price."""
    return quotes.quote_rejects(quotes.normalize_quotes(quotes.flatten_quotes(_responses(spark, data_dir))))


def tick_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with symbol and price encoded as topic records."""
    return quotes.encode_ticks(quotes.normalize_quotes(quotes.flatten_quotes(_responses(spark, data_dir))))


def quote_poll_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies published as keyed tick records for the watchlists' own symbols.

    Error replies are quarantined and the number of records sent is logged; the topic is a
    folder here. Returns the records sent.
    """
    root = run_folder(spark, "quote-poll")
    outbox, errors = quote_tables(root)
    ingest_replies(_responses(spark, data_dir), read_table(spark, data_dir, "watchlists"), outbox, errors,
                   publish=lambda rows: publish_to_folder(rows, f"{root}/topic", TOPIC_NAME, TOPIC_PARTITIONS))
    return outbox.read(spark).select("response_id", "pos", "key", "value")


def render_sql(template: str, seconds: int = 60) -> str:
    """Fill a reference SQL template with the catalogue's parameters."""
    return template.format(as_of=REPORT_AS_OF, minutes=REPORT_MINUTES, symbol=REPORT_SYMBOL,
                           processed_at=LOAD_INSTANT, seconds=seconds)


# --- sinks and streams ------------------------------------------------------
# These jobs write into a fresh folder under the session's shared checkpoint
# folder (spark.checkpoint.dir) and return what the sink holds afterwards.

# Lake read-back parameters: a date range and the symbols to read.
LAKE_READ_FIRST_DAY = "2026-05-10"
LAKE_READ_LAST_DAY = "2026-05-12"
LAKE_READ_SYMBOLS = ("ORBUSDT", "KELUSDT", "MAVUSDT", "00731", "4096")
TOPIC_NAME = "market-ticks"
TOPIC_PARTITIONS = 12
# The two feeds that are compared.
FEED_TOPICS = ("desk-ticks", "venue-ticks")


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_records(spark, data_dir, "price_records.parquet")


def _pipeline(spark: SparkSession, name: str):
    return IngestPipeline.under(run_folder(spark, name), processed_at=LOAD_INSTANT)


def tick_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the tick table; returns the table's content."""
    pipeline = _pipeline(spark, "tick-stream-ingest")
    pipeline.drain(_record_stream(spark, data_dir), sinks=("ticks",))
    return pipeline.tick_table.read(spark)


def bar_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into watermarked 1-minute bars; returns the bar table."""
    pipeline = _pipeline(spark, "bar-stream-ingest")
    pipeline.drain(_record_stream(spark, data_dir), sinks=("bars",))
    return pipeline.bar_table.read(spark)


def stream_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars the watermarked stream emits over the whole topic, read back from its sink."""
    return bar_stream_ingest_job(spark, data_dir)


def price_jump_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised while the topic streams: closed bars that jump by 5 percent or more."""
    root = run_folder(spark, "price-alerts")
    table = alert_table_at(f"{root}/alerts")
    start_jump_alerts(_record_stream(spark, data_dir), table, f"{root}/checkpoint", trigger=DRAIN).awaitTermination()
    return table.read(spark)


def lake_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the lake; returns the lake read back with its schema."""
    pipeline = _pipeline(spark, "lake-stream-ingest")
    pipeline.drain(_record_stream(spark, data_dir), sinks=("lake",))
    return read_lake(spark, pipeline.lake_path)


def tick_table_trim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table after old ticks that the lake holds left it; both are filled from the topic."""
    pipeline = _pipeline(spark, "tick-trim")
    pipeline.drain(_record_stream(spark, data_dir), sinks=("ticks", "lake"))
    trim_ticks(spark, pipeline.tick_table, pipeline.lake_path, as_of=LOAD_INSTANT)
    return pipeline.tick_table.read(spark).select(*TICK_COLUMNS)


def tick_table_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table copied into day files and read back; replayed ticks are there once."""
    table = ParquetTable(path=f"{data_dir}/price_ticks.parquet", schema=TICK_SCHEMA, key=["id"])
    days = day_files_at(run_folder(spark, "day-files"))
    export_inserted(spark, table, days)
    return exported_ticks(spark, days)


def feed_price_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price gaps between the desk and the venue feed, minute by minute, as the stream wrote them."""
    root = run_folder(spark, "feed-gaps")
    table = feed_gap_table_at(f"{root}/gaps")
    source = folder_records(spark, data_dir, "live_records.parquet")
    start_feed_gaps(source, table, f"{root}/checkpoint", *FEED_TOPICS, trigger=DRAIN).awaitTermination()
    return table.read(spark)


def reject_reprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks recovered from the topic's rejected records and moved to the tick table."""
    pipeline = _pipeline(spark, "reject-recovery")
    pipeline.drain(_record_stream(spark, data_dir), sinks=("ticks",))
    return reprocess_rejects(spark, pipeline.reject_table, pipeline.tick_table, LOAD_INSTANT)


def batch_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read and rows written per sink in one ingest run into empty sinks."""
    pipeline = _pipeline(spark, "ingest-run")
    pipeline.drain(_record_stream(spark, data_dir))
    totals = pipeline.counts.totals()
    order = ["records_read", "ticks_written", "rejects", "bars_written", "lake_rows"]
    return spark.createDataFrame([(c, int(totals.get(c, 0))) for c in order], "counter string, n bigint")


def jdbc_tick_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks appended to a keyed tick table in batch, then once more as a replay; returns the table.

    The table here is Parquet-backed; :class:`tidemark.sinks.keyed.JdbcTable`
    takes its place for a relational database with the same append.
    """
    pipeline = _pipeline(spark, "tick-table")
    for _ in range(2):
        write_tick_batch(_records(spark, data_dir), pipeline.tick_table, None, LOAD_INSTANT)
    return pipeline.tick_table.read(spark)


def jdbc_bar_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed bars appended to a table that starts as the stored bars, then again as a replay; returns the table."""
    pipeline = _pipeline(spark, "bar-table")
    pipeline.bar_table.write(_bars(spark, data_dir))
    pipeline.drain(_record_stream(spark, data_dir), sinks=("bars",))
    replay = _pipeline(spark, "bar-table-replay")
    replay.bar_table = pipeline.bar_table
    replay.drain(_record_stream(spark, data_dir), sinks=("bars",))
    return pipeline.bar_table.read(spark)


def _write_lake_batch(spark: SparkSession, data_dir: str, name: str):
    pipeline = _pipeline(spark, name)
    write_lake_batch(_records(spark, data_dir), pipeline.lake_path, pipeline.reject_table)
    return pipeline


def lake_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks written to the lake in batch; returns the lake read back."""
    return read_lake(spark, _write_lake_batch(spark, data_dir, "lake").lake_path)


def lake_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A date range and a few symbols read from a lake written from the topic."""
    lake = _write_lake_batch(spark, data_dir, "lake").lake_path
    return read_lake(spark, lake, LAKE_READ_FIRST_DAY, LAKE_READ_LAST_DAY, LAKE_READ_SYMBOLS)


def rejected_tick_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records (invalid ticks, unwritable lake symbols) stored once per id."""
    table = _pipeline(spark, "reject-table").reject_table
    append_new_rows(table, records.all_rejects(_records(spark, data_dir)), label="reject table")
    return table.read(spark).select("id", "reason", "value_text")


def kafka_tick_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poller records published to a topic folder and read back with partition and offset."""
    path = run_folder(spark, "topic")
    polled = quotes.poll_records(_responses(spark, data_dir), read_table(spark, data_dir, "watchlists"),
                                 keep_order_columns=True)
    publish_to_folder(polled, path, TOPIC_NAME, TOPIC_PARTITIONS)
    return topic_folder(path).read(spark).select("key", "value", "partition", "offset")


def stream_quote_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies streamed into keyed tick records; returns the published records."""
    root = run_folder(spark, "quote-stream")
    replies = folder_responses(spark, data_dir, "quote_responses.parquet")
    query, outbox = start_quote_ingest(replies, read_table(spark, data_dir, "watchlists"), root)
    query.awaitTermination()
    return outbox.read(spark).select("response_id", "pos", "key", "value")


def stream_bar_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed bars completed with batch bars over the lake for windows the stream never closed."""
    pipeline = _pipeline(spark, "bar-backfill")
    pipeline.drain(_record_stream(spark, data_dir), sinks=("bars", "lake"))
    lake_bars = bars.tumbling_bars(read_lake(spark, pipeline.lake_path))
    append_new_rows(pipeline.bar_table, lake_bars, label="bar table")
    return pipeline.bar_table.read(spark)


def store_delay_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how long ticks took to reach the tick table."""
    return analytics.store_delays(_ticks(spark, data_dir))
