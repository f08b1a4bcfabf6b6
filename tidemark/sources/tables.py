"""Stored tables as Parquet files under one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a relational table, split into parallel range reads when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a batch input read in fewer partitions than there are cores.

    A large file written as one row group is scanned by one task; before
    per-row parsing (JSON decoding) its rows are spread round-robin over all
    cores. Inputs of many files already have enough partitions and pass
    unchanged, as do streaming frames.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as it is
        return df
    return df.repartition(cores) if partitions < cores else df
