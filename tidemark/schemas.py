"""Declared schemas, written once and shared by readers, parsers and sinks."""

from pyspark.sql import types as T

# One record as a topic source delivers it (the Kafka source's columns).
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON tick message carried in a record's value; each field keeps its JSON type until checked.
MESSAGE_FIELDS = "struct<symbol variant, price variant, source variant, event_time variant, ingest_ts variant>"

# A landed reply of the price endpoint.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A stored tick; symbol, price and event_time are required.
TICK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_ts", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
])

TICK_COLUMNS = ["id", "symbol", "price", "source", "event_time", "ingest_ts"]

# A tick in the lake, partitioned by dt then symbol.
LAKE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_ts", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("symbol", T.StringType()),
])

LAKE_COLUMNS = ["id", "symbol", "price", "source", "event_time", "ingest_ts", "dt"]

# A bar; (symbol, window_start) is its key.
BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("n_ticks", T.LongType()),
])

BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]
BAR_KEY = ["symbol", "window_start"]

# A rejected topic record, kept for inspection and for reading it again.
REJECT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("key_text", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
])

REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]

# A record published to the tick topic by the quote poller.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("fetched_at", T.TimestampType()),
])
