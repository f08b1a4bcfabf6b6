"""Find topic records that reached neither the tick table nor the reject table, and ingest them.

Tables here serve several topics, whose partitions and offsets overlap, so rows are keyed by
topic and record id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.codecs import PARTITION_SHIFT, record_id
from tidemark.functions.timefmt import instant
from tidemark.operators.records import RECORD_ORIGIN, checked_ticks, stored_rejects
from tidemark.schemas import REJECT_SCHEMA, TICK_COLUMNS, TICK_SCHEMA
from tidemark.session import run_folder
from tidemark.sinks.keyed import ParquetTable, append_new_rows, id_bounds
from tidemark.sources.tables import spread_input

TOPIC = T.StructField("topic", T.StringType())
KEY = ["topic", "id"]
# Offsets whose records are put in order together.
BLOCK_OFFSETS = 1_000_000


@dataclass
class TopicStore:
    """The tick and the reject table of several topics."""

    ticks: ParquetTable
    rejects: ParquetTable

    @classmethod
    def under(cls, root: str) -> "TopicStore":
        return cls(ParquetTable(f"{root}/ticks", T.StructType([TOPIC, *TICK_SCHEMA.fields]), KEY, sort_by=KEY, date_of="event_time"),
                   ParquetTable(f"{root}/rejects", T.StructType([TOPIC, *REJECT_SCHEMA.fields]), KEY, sort_by=KEY, date_of="arrived"))

    def ingest(self, records: DataFrame, processed_at=None) -> None:
        """Store each record once: valid ticks in the tick table, all others in the reject table."""
        checked = checked_ticks(spread_input(records), keep=("topic", *RECORD_ORIGIN)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = (checked.where("reject_reason is null").select("topic", *TICK_COLUMNS, instant(processed_at).alias("processed_at")))
            rejects = stored_rejects(checked, extra=("topic",))
            for table, rows, day in ((self.ticks, valid, "event_time"), (self.rejects, rejects, "arrived")):
                days = rows.agg(F.collect_set(F.to_date(day))).first()[0]
                if days:
                    append_new_rows(table, rows, bounds=id_bounds(rows), label=table.path, dates=sorted(days))
        finally:
            checked.unpersist()

    def keys(self, spark: SparkSession) -> DataFrame:
        """Topic and id of every stored record."""
        return self.ticks.read(spark).select(*KEY).union(self.rejects.read(spark).select(*KEY))


def missing_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The records whose topic and id (``stored``) no table holds; redelivered copies stay."""
    return records.withColumn("id", record_id()).join(stored, KEY, "left_anti").drop("id")


def missing_ranges(missing: DataFrame, stored: DataFrame) -> DataFrame:
    """Ranges of missing records per topic partition, with the valid ticks among them.

    A range runs until the next stored record, whatever offset numbers lie unused in
    between; all its records have the same number of stored ones before them. Those are
    counted within blocks of offsets first and then over the blocks, so no task
    puts a whole partition in order.
    """
    position = ["topic", "partition", "offset"]
    lost = (checked_ticks(missing, keep=("topic",)).select(*position, F.col("reject_reason").isNull().cast("bigint").alias("tick")).distinct())
    held = stored.select("topic", F.shiftright("id", PARTITION_SHIFT).cast("int").alias("partition"),
                         F.col("id").bitwiseAND(2**PARTITION_SHIFT - 1).alias("offset"), F.lit(None).cast("bigint").alias("tick"))
    block = ["topic", "partition", "block"]
    rows = (lost.union(held.join(lost.select("topic", "partition").distinct(), ["topic", "partition"], "left_semi").select(*position, "tick"))
            .withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS)).withColumn("held", F.col("tick").isNull().cast("bigint")))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.sum("held").alias("held")).select(*block, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    in_block = F.sum("held").over(Window.partitionBy(*block).orderBy("offset"))
    return (rows.withColumn("held_before", in_block).where("tick is not null").join(blocks, block)
            .groupBy("topic", "partition", (F.col("before") + F.col("held_before")).alias("run"))
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("n_records"), F.sum("tick").alias("n_ticks"))
            .drop("run"))


def repair_ingestion(records: DataFrame, store: TopicStore, processed_at=None) -> DataFrame:
    """Report the ranges of records that ``store`` lacks, ingest them and check again.

    ``records`` is what the topics hold, read in one batch. A run that stops midway has
    stored some of the records; the next one finds and stores the rest, each once.
    """
    spark = records.sparkSession
    path = run_folder(spark, "missing-ranges")
    stored = store.keys(spark)
    missing = missing_records(records, stored)
    missing_ranges(missing, stored).write.parquet(path)
    store.ingest(missing, processed_at)
    left = missing_records(records, store.keys(spark)).count()
    if left:
        raise RuntimeError(f"{left} records are still missing after the repair")
    return spark.read.parquet(path)
