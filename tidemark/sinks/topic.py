"""Publishing keyed tick records to the tick topic.

With a broker, records go through Spark's Kafka sink: key = symbol so each
symbol stays in one partition and in order, acknowledgement from all replicas,
three retries, idempotent sends and a 50 ms linger; the sink flushes its
producer at the end of every task, i.e. after each poll cycle's batch.

Without a broker (offline runs and tests), a topic folder holds the same
record columns as Parquet: the partition is a hash of the key, and offsets
grow with (fetched_at, response_id, pos) inside a partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import RECORD_SCHEMA
from tidemark.sinks.keyed import ParquetTable

KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "50",
    "kafka.enable.idempotence": "true",
    "kafka.max.in.flight.requests.per.connection": "5",
}


def publish_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                  options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` records to a Kafka topic (needs the Kafka connector on the classpath).

    When ``fetched_at`` is present, records are clustered by key and ordered by
    (fetched_at, response_id, pos) inside each task, so one producer sends a
    key's records in order; idempotent sends keep that order across retries.
    """
    ordered = records
    if "fetched_at" in records.columns:
        ordered = records.repartition("key").sortWithinPartitions("key", "fetched_at", "response_id", "pos")
    writer = (ordered.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for k, v in {**KAFKA_PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    writer.save()


def topic_folder(path: str) -> ParquetTable:
    return ParquetTable(path=path, schema=RECORD_SCHEMA, key=["partition", "offset"])


def publish_to_folder(records: DataFrame, path: str, topic: str, partitions: int = 12) -> int:
    """Append records to a topic folder; returns how many were published.

    ``records`` has key, value, fetched_at, response_id and pos. The global
    sort is range-partitioned, so a hot key is spread over many tasks. A record's offset is
    its place in that order, after the folder's current maximum, so offsets follow the
    order inside every partition and grow by no more than the records published.
    """
    spark: SparkSession = records.sparkSession
    folder = topic_folder(path)
    base = folder.read(spark).agg(F.coalesce(F.max("offset") + 1, F.lit(0)).alias("b")).first()["b"]
    partition = F.when(F.col("key").isNull(), F.pmod(F.hash("value"), F.lit(partitions))) \
        .otherwise(F.pmod(F.hash("key"), F.lit(partitions)))
    laid = (records.withColumn("partition", partition.cast("int"))
            .orderBy("partition", "fetched_at", "response_id", "pos")
            .withColumn("_task", F.spark_partition_id())
            .withColumn("_place", F.monotonically_increasing_id() - F.shiftleft(F.col("_task").cast("long"), 33)))
    laid = laid.persist()
    try:
        sizes = dict(laid.groupBy("_task").count().collect())
        if not sizes:
            return 0
        before = list(accumulate((sizes.get(task, 0) for task in range(max(sizes))), initial=int(base)))
        folder.write(laid.withColumn("offset", F.get(F.lit(before).cast("array<bigint>"), F.col("_task")) + F.col("_place"))
                     .select("key", "value", F.lit(topic).alias("topic"), "partition", "offset",
                             F.col("fetched_at").alias("timestamp"), F.lit(0).alias("timestampType")))
        return sum(sizes.values())
    finally:
        laid.unpersist()
