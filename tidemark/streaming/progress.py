"""A lasting log of a tick stream: one row per delivery with its records, ticks, rejects and late ticks.

A delivery is what arrived in one stretch of time, a minute by default. A trigger may bring
one delivery or, after a pause, many; each gets its own row either way. The log itself keeps
how far event time has come, so a restarted stream goes on where the log ends.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.records import checked_ticks
from tidemark.sinks.keyed import ParquetTable, append_new_rows
from tidemark.streaming.ingest import BAR_TRIGGER, BAR_WIDTH, WATERMARK_DELAY

LOG_SCHEMA = T.StructType([T.StructField("delivery", T.TimestampType()), *[T.StructField(c, T.LongType()) for c in ("n_records", "n_ticks", "n_rejects", "n_late")],
                           T.StructField("watermark", T.TimestampType())])


def progress_table_at(path: str) -> ParquetTable:
    """Log table keyed by delivery, in date directories."""
    return ParquetTable(path=path, schema=LOG_SCHEMA, key=["delivery"], date_of="delivery")


def delivery_counts(records: DataFrame, logged: DataFrame, every: str = "1 minute", width: str = BAR_WIDTH,
                    delay: str = WATERMARK_DELAY) -> DataFrame:
    """Log rows of the deliveries in ``records``, given the rows ``logged`` for earlier ones.

    ``n_records`` counts redelivered copies, the other counts take each record once. A valid
    tick is late when its bar's window closed ``delay`` before the newest event time of earlier
    deliveries. ``watermark`` is that newest time after the delivery, less the delay.
    """
    wait = F.expr(f"INTERVAL {delay}")
    checked = (checked_ticks(records, keep=("topic", "timestamp"))
               .select(F.window("timestamp", every).start.alias("delivery"), "topic", "partition", "offset",
                       F.when(F.col("reject_reason").isNull(), F.col("event_time")).alias("event_time")))
    single = checked.groupBy("delivery", "topic", "partition", "offset", "event_time").agg(F.count(F.lit(1)).alias("copies"))
    newest = single.groupBy("delivery").agg((F.max("event_time") - wait).alias("watermark"))
    order = Window.orderBy("delivery")
    marks = (newest.unionByName(logged.select("delivery", "watermark").join(newest, "delivery", "left_anti"))
             .select("delivery", F.max("watermark").over(order).alias("watermark"),
                     F.max("watermark").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before")))
    # Rejects have no event time, and Spark drops rows whose window has none.
    closes = F.window("at", width).end
    return (single.withColumn("at", F.coalesce("event_time", "delivery")).withColumn("closes", closes).join(marks, "delivery").groupBy("delivery", "watermark")
            .agg(F.sum("copies").alias("n_records"), F.count("event_time").alias("n_ticks"), F.count_if(F.col("event_time").isNull()).alias("n_rejects"),
                 F.count_if(F.col("event_time").isNotNull() & (F.col("closes") <= F.col("before"))).alias("n_late"))
            .select(*LOG_SCHEMA.names))


def last_row(spark: SparkSession, log: ParquetTable, first_delivery) -> DataFrame:
    """The newest log row before a delivery, looked for among that day's rows first."""
    for dates in ([first_delivery.date()], None):
        newest = log.stored(spark, dates).where(F.col("delivery") < F.lit(first_delivery)).orderBy(F.desc("delivery")).limit(1).collect()
        if newest:
            break
    return spark.createDataFrame([tuple(r[c] for c in LOG_SCHEMA.names) for r in newest], LOG_SCHEMA)


def start_progress_log(records: DataFrame, log: ParquetTable, checkpoint: str, every: str = "1 minute",
                       trigger: dict | None = None) -> StreamingQuery:
    """Append a log row for every delivery; each must arrive within one trigger."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            start = F.window("timestamp", every).start
            seen = batch.agg(F.min("timestamp").alias("low")).select(F.window("low", every).start.alias("low")).first()
            if seen is not None and seen["low"] is not None:
                counts = delivery_counts(batch, last_row(batch.sparkSession, log, seen["low"]), every)
                days = sorted(r[0] for r in batch.select(F.to_date(start)).distinct().collect())
                append_new_rows(log, counts, label="progress log", dates=days)
        finally:
            batch.unpersist()

    return (records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or BAR_TRIGGER)).start())
