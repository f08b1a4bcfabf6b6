"""Second reading of rejected topic records: recover the ticks that they still hold.

The first reading takes a message only as the feed should send it. Here four known faults
are repaired; what still lacks a symbol, a price or a time stays in the reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codecs import json_double, json_long, json_number_text, json_string, json_value, only_json_value
from tidemark.functions.prices import parse_price
from tidemark.functions.timefmt import epoch_millis, instant, millis_to_timestamp
from tidemark.schemas import TICK_COLUMNS
from tidemark.session import run_folder
from tidemark.sinks.keyed import DATE_PARTITION, ParquetTable, append_new_rows, id_bounds

# An instant as the feed writes it, with six fractional digits or none.
EVENT_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00$"


def recover_ticks(rejects: DataFrame) -> DataFrame:
    """Ticks read from rejected records (``id``, ``value_text``, ``key_text``), with their table date ``arrived``.

    - An array of exactly one message is that message.
    - A missing symbol is the record's key, unless that is empty.
    - A price given as text is read like a quote's price.
    - Without a usable ``ingest_ts``, the message's own event time counts, to the millisecond.
    """
    parsed = rejects.select("id", "key_text", "arrived", F.explode(F.array(only_json_value(F.col("value_text"), "variant"))).alias("_m"))
    items = F.try_variant_get("body", "$", "array<variant>")
    message = F.when(F.size(items) == 1, F.get(items, F.lit(0))).when(items.isNull(), F.col("body"))
    fields = ("symbol", "price", "source", "event_time", "ingest_ts")
    read = (parsed.withColumn("body", json_value("_m")).withColumn("message", message)
            .select("id", "key_text", "arrived", F.col("_m.text").alias("text"),
                    *[F.try_variant_get("message", f"$.{name}", "variant").alias(name) for name in fields]))
    symbol = F.coalesce(json_string(F.col("symbol")), json_number_text(F.col("symbol"), F.col("text"), "symbol"), F.nullif("key_text", F.lit("")))
    written = json_string(F.col("event_time"))
    own_time = F.when(written.rlike(EVENT_TIME_PATTERN), epoch_millis(written.try_cast("timestamp")))
    sent = F.when(millis_to_timestamp(json_long(F.col("ingest_ts"))).isNotNull(), json_long(F.col("ingest_ts")))
    return (read.select("id", symbol.alias("symbol"), F.coalesce(json_double(F.col("price")), parse_price(json_string(F.col("price")))).alias("price"),
                        json_string(F.col("source")).alias("source"), F.coalesce(sent, own_time).alias("ingest_ts"), "arrived")
            .withColumn("event_time", millis_to_timestamp("ingest_ts"))
            .where("symbol is not null and price is not null and event_time is not null").select(*TICK_COLUMNS, "arrived"))


def reprocess_rejects(spark: SparkSession, reject_table: ParquetTable, tick_table: ParquetTable, processed_at=None) -> DataFrame:
    """Move every recoverable tick from the reject table to the tick table; returns the recovered ticks.

    Ticks are stored first, by id, and their records leave the reject table after that, so a run
    that stops midway loses none and the next run stores none twice. Other records stay with
    their reason.
    """
    path = run_folder(spark, "recovered-ticks")
    recover_ticks(reject_table.read(spark)).dropDuplicates(["id"]).write.parquet(path)
    recovered = spark.read.parquet(path)
    days = recovered.agg(F.collect_set(F.to_date("event_time")).alias("ticks"), F.collect_set(F.to_date("arrived")).alias("rejects")).first()
    if days["rejects"]:
        append_new_rows(tick_table, recovered.withColumn("processed_at", instant(processed_at)), bounds=id_bounds(recovered),
                        label="tick table", dates=sorted(days["ticks"]))
        reject_table.replace(spark, sorted(days["rejects"]),
                             lambda rows: rows.join(recovered.select("id"), "id", "left_anti").drop(DATE_PARTITION))
    return recovered.select(*TICK_COLUMNS)
