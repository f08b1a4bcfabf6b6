"""Topic record streams: a Kafka topic, or a folder of record files for offline runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import RECORD_SCHEMA, RESPONSE_SCHEMA
from tidemark.session import use_utc

# Records per trigger on a topic source: batches stay bounded after downtime.
MAX_OFFSETS_PER_TRIGGER = 1000


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Stream a Kafka topic (needs the Kafka connector on the classpath).

    Reads from the earliest offset on first start; later starts resume from
    the query's checkpoint, and fail if the topic has lost offsets since.
    """
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_stretch(spark: SparkSession, bootstrap_servers: str, topic: str, start_ms: int | None = None,
                  end_ms: int | None = None) -> DataFrame:
    """Read a Kafka topic in one batch, between two arrival times in epoch milliseconds."""
    use_utc(spark)
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    if start_ms is not None:
        reader = reader.option("startingTimestamp", str(start_ms)).option("startingOffsetsByTimestampStrategy", "latest")
    if end_ms is not None:
        reader = reader.option("endingTimestamp", str(end_ms))
    return reader.load()


def folder_records(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream record files (Parquet with the topic source's columns) as they land in ``folder``.

    ``file_glob`` restricts what counts, such as ``price_records.parquet``, be it a
    file or a folder of part files.
    """
    return _landed(spark, RECORD_SCHEMA, folder, file_glob, max_files_per_trigger)


def folder_responses(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed quote replies from files as they land in ``folder``."""
    return _landed(spark, RESPONSE_SCHEMA, folder, file_glob, max_files_per_trigger)


def _landed(spark: SparkSession, schema: StructType, folder: str, file_glob: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    """Stream Parquet files; the name is part of the path, as a filter would only see part files."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{{{file_glob}}}" if file_glob else folder)
