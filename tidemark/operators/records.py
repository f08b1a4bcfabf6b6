"""Topic records to ticks: inspection, decoding, validation, ids and duplicate checks.

The same operators accept batch and streaming record frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.codecs import (bytes_text, json_double, json_long, json_number_text, json_string,
                                       json_value, only_json_value, plain_message_parts, plain_number, record_id)
from tidemark.functions.timefmt import instant, millis_to_timestamp
from tidemark.schemas import MESSAGE_FIELDS, TICK_COLUMNS
from tidemark.sinks.lake import partition_value_ok
from tidemark.sources.tables import spread_input


# What the reject table keeps of a record beside its value.
RECORD_ORIGIN = ("key", "timestamp")


def topic_records(records: DataFrame) -> DataFrame:
    """Records for inspection: position, arrival time, key and value as UTF-8 text.

    An empty key reads as null; an empty value stays an empty string.
    """
    return records.select("partition", "offset", "timestamp",
                          F.nullif(bytes_text("key"), F.lit("")).alias("key_text"),
                          bytes_text("value").alias("value_text"))


def decode_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each record's JSON value into the five message fields plus its stable id.

    Field names match case-sensitively, extra fields are ignored, and a field of the wrong
    JSON type is null on its own. A value that is not exactly one JSON object gives nulls,
    never an error. ``keep`` names record columns to carry along (such as ``partition``,
    ``offset``, ``value``). Only messages in an unusual form go through the JSON parser. Both
    readings sit in generators, so later filters on their fields do not repeat them.
    """
    text = bytes_text("value")
    cut = records.select(record_id().alias("id"), *keep, text.alias("_text"), F.explode(F.array(plain_message_parts(text))).alias("_parts"))
    parsed = cut.select("id", *keep, "_parts", F.explode(F.array(F.when(F.col("_parts").isNull(), only_json_value(F.col("_text"), MESSAGE_FIELDS)))).alias("_m"))
    message = json_value("_m")
    symbol = F.coalesce(json_string(message.symbol), json_number_text(message.symbol, F.col("_m.text"), "symbol"))
    part = lambda place: F.get("_parts", F.lit(place))
    either = lambda plain, other: F.when(F.col("_parts").isNotNull(), plain).otherwise(other)
    return parsed.select("id", either(part(3), symbol).alias("symbol"),
                         either(plain_number(part(6), "double"), json_double(message.price)).alias("price"),
                         either(part(9), json_string(message.source)).alias("source"),
                         either(part(13), json_string(message.event_time)).alias("event_time"),
                         either(plain_number(part(16), "bigint"), json_long(message.ingest_ts)).alias("ingest_ts"), *keep)


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Replace the message's event-time text with the instant of ``ingest_ts``.

    Null when ``ingest_ts`` is null or lies outside years 1 to 9999.
    """
    return decoded.withColumn("event_time", millis_to_timestamp("ingest_ts"))


def clean_ticks(decoded: DataFrame) -> DataFrame:
    """Keep decoded ticks with a symbol and a price, with event time derived from ``ingest_ts``.

    NaN, zero and negative prices, empty symbols and repeated records survive;
    a null event time is kept here and rejected by :func:`split_ticks`.
    """
    return (with_event_time(decoded)
            .where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
            .select(*TICK_COLUMNS))


def reject_reason() -> Column:
    """First missing required field of a decoded tick, or null for a valid one."""
    return (F.when(F.col("symbol").isNull(), F.lit("missing_symbol"))
            .when(F.col("price").isNull(), F.lit("missing_price"))
            .when(F.col("event_time").isNull(), F.lit("missing_event_time")))


def checked_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record decoded, with event time and ``reject_reason`` (null when valid).

    Carries partition, offset and the raw value so rejects keep their payload; ``keep``
    names further record columns to carry, such as ``topic``.
    """
    decoded = with_event_time(decode_ticks(records, keep=("partition", "offset", "value", *keep)))
    return decoded.withColumn("reject_reason", reject_reason())


def valid_ticks(checked: DataFrame) -> DataFrame:
    """Valid ticks: symbol, price and event time all present (NaN and empty symbols are values)."""
    return checked.where(F.col("reject_reason").isNull()).select(*TICK_COLUMNS)


def tick_rejects(checked: DataFrame) -> DataFrame:
    """Records that are not valid ticks, with the reason and the raw value as text."""
    return (checked.where(F.col("reject_reason").isNotNull())
            .select("id", "partition", "offset", F.col("reject_reason").alias("reason"),
                    bytes_text("value").alias("value_text")))


def stored_rejects(checked: DataFrame, reason: str = "reject_reason", extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows for the reject table: records with a reason, their key and value as text and their arrival.

    ``checked`` also carries the record columns ``RECORD_ORIGIN`` and ``extra``.
    """
    return checked.where(F.col(reason).isNotNull()).select(
        "id", F.col(reason).alias("reason"), bytes_text("value").alias("value_text"), bytes_text("key").alias("key_text"),
        F.col("timestamp").alias("arrived"), *extra)


def split_ticks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid ticks, rejects): together they hold every input record exactly once."""
    checked = checked_ticks(records)
    return valid_ticks(checked), tick_rejects(checked)


def all_rejects(records: DataFrame) -> DataFrame:
    """Every rejected record once per id: invalid ticks, then valid ticks the lake cannot file.

    A symbol that cannot name a lake partition gives reason ``bad_partition_value``; an
    invalid tick keeps its tick reason. Redelivered copies are collapsed after the decision,
    so only rejects are shuffled. Columns are those of the reject table.
    """
    checked = checked_ticks(spread_input(records), keep=RECORD_ORIGIN)
    reason = F.coalesce(F.col("reject_reason"),
                        F.when(~partition_value_ok(), F.lit("bad_partition_value")))
    return stored_rejects(checked.withColumn("reason", reason), "reason").distinct()


def inspect_topic(records: DataFrame, start=None, end=None) -> DataFrame:
    """Records that arrived from ``start`` until before ``end``, each with its message and its fate.

    Redelivered copies show once; records that cannot be decoded are shown too. ``status`` is
    ``valid`` or the reject reason. The number of records read, copies included, is reported
    as the observed metric ``records_read``.
    """
    arrived = F.lit(True)
    if start is not None:
        arrived &= F.col("timestamp") >= instant(start)
    if end is not None:
        arrived &= F.col("timestamp") < instant(end)
    read = records.where(arrived).observe("topic_inspection", F.count(F.lit(1)).alias("records_read"))
    kept = ("topic", "partition", "offset", "timestamp", "key", "value")
    decoded = with_event_time(decode_ticks(read.select(*kept).distinct(), keep=kept))
    return decoded.select("topic", "partition", "offset", "timestamp", F.nullif(bytes_text("key"), F.lit("")).alias("key_text"),
                          bytes_text("value").alias("value_text"), "symbol", "price", "source", "event_time",
                          F.coalesce(reject_reason(), F.lit("valid")).alias("status"))


def audit_columns(records: DataFrame, processed_at=None) -> DataFrame:
    """One row per distinct record position with its stable id and the load instant."""
    return (records.select("partition", "offset").dropDuplicates(["partition", "offset"])
            .select("partition", "offset", record_id().alias("id"),
                    instant(processed_at).alias("processed_at")))


def unique_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per id: redelivered copies of a record collapse, producer retries stay.

    Ticks decoded from one topic position are identical rows, so a hash
    ``distinct`` collapses them.
    """
    return ticks.distinct()


def stored_tick_replays(ticks: DataFrame) -> DataFrame:
    """Ticks stored twice by replayed writes, each pointing at its original.

    Copies agree on symbol, price, source, event_time and ingest_ts (null equals
    null, NaN equals NaN); the smallest id of a group is the original. Groups
    are found with a partial aggregate, so even a tick replayed millions of
    times is combined map-side; only groups with copies are joined back, and
    adaptive execution splits a skewed group across tasks.
    """
    content = ["symbol", "price", "source", "event_time", "ingest_ts"]
    groups = (ticks.groupBy(*content)
              .agg(F.min("id").alias("original_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    t, g = ticks.alias("t"), groups.alias("g")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"g.{c}")) for c in content]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    return (t.join(g, condition).where(F.col("t.id") != F.col("g.original_id"))
            .select(F.col("t.id").alias("id"), F.col("g.original_id").alias("original_id")))


def topic_duplicate_report(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, redelivered copies and producer retries.

    A retry is a distinct offset whose key and value bytes (null equal to null)
    equal those of a smaller offset of the same partition; null values are not
    retries. Positions are collapsed first, so later steps see one row per offset;
    a redelivered record is a copy of the whole row, so grouping by its key and
    value bytes as well keeps one group per position and lets Spark hash it.
    """
    positions = (records.groupBy("partition", "offset", "key", "value")
                 .agg(F.count(F.lit(1)).alias("copies")))
    retries = (positions.where(F.col("value").isNotNull())
               .groupBy("partition", "key", "value").agg((F.count(F.lit(1)) - 1).alias("_retries"))
               .groupBy("partition").agg(F.sum("_retries").alias("n_retried")))
    totals = positions.groupBy("partition").agg(F.sum("copies").alias("n_rows"),
                                                F.count(F.lit(1)).alias("n_offsets"))
    return (totals.join(retries, "partition", "left")
            .select("partition", F.col("n_rows").cast("long").alias("n_rows"), "n_offsets",
                    (F.col("n_rows") - F.col("n_offsets")).cast("long").alias("n_redelivered"),
                    F.coalesce("n_retried", F.lit(0)).cast("long").alias("n_retried")))


# --- reference SQL (DuckDB dialect) -------------------------------------------
# Each statement states what the operator above returns, over the stored tables
# as views. Placeholder: {processed_at} (UTC text).

TOPIC_RECORDS_SQL = """
SELECT partition, "offset", "timestamp", nullif(decode(key), '') AS key_text, decode(value) AS value_text
FROM price_records
"""

AUDIT_COLUMNS_SQL = """
SELECT DISTINCT partition, "offset", (CAST(partition AS BIGINT) << 48) + "offset" AS id,
       TIMESTAMPTZ '{processed_at}+00' AS processed_at
FROM price_records
"""

STORED_TICK_REPLAYS_SQL = """
SELECT id, original_id FROM (
  SELECT id, min(id) OVER (PARTITION BY symbol, price, source, event_time, ingest_ts) AS original_id
  FROM price_ticks)
WHERE id <> original_id
"""

TOPIC_DUPLICATE_REPORT_SQL = """
WITH pos AS (
  SELECT partition, "offset", count(*) AS copies, max(key) AS key, max(value) AS value
  FROM price_records GROUP BY partition, "offset"),
r AS (
  SELECT partition, sum(c - 1) AS n_retried FROM (
    SELECT partition, key, value, count(*) AS c FROM pos WHERE value IS NOT NULL GROUP BY ALL)
  GROUP BY partition),
t AS (SELECT partition, sum(copies) AS n_rows, count(*) AS n_offsets FROM pos GROUP BY partition)
SELECT t.partition, CAST(n_rows AS BIGINT) AS n_rows, n_offsets,
       CAST(n_rows - n_offsets AS BIGINT) AS n_redelivered,
       CAST(coalesce(r.n_retried, 0) AS BIGINT) AS n_retried
FROM t LEFT JOIN r USING (partition)
"""
