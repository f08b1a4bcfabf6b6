"""The tick lake: Parquet partitioned by UTC date, then symbol.

A symbol that cannot name a partition directory (empty, longer than 200 UTF-8 bytes, too
long once escaped, or the name that stands for null) is kept out and reported as a
``bad_partition_value`` reject.
Reads declare the schema, so an all-digit symbol such as ``00731`` stays text,
and filters on ``dt`` and ``symbol`` prune directories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import LAKE_COLUMNS, LAKE_SCHEMA, REJECT_SCHEMA
from tidemark.sinks.keyed import ParquetTable, append_new_rows

MAX_PARTITION_VALUE_BYTES = 200
# Spark writes each of these characters as three in a directory's name.
ESCAPED = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
# The longest name a directory may have, less "symbol=".
MAX_NAME_BYTES = 255 - len("symbol=")
NULL_NAME = "__HIVE_DEFAULT_PARTITION__"
# A writing task covers at most this many partition directories and about this many rows, so
# parallelism follows a batch's data while files stay about one per directory.
DIRECTORIES_PER_TASK = 32
ROWS_PER_TASK = 4_000_000
# Size of a compacted lake file, if there is that much data.
TARGET_FILE_BYTES = 128 << 20


def partition_value_ok(symbol: str = "symbol"):
    """Whether a symbol can name a partition directory."""
    name, size = F.col(symbol), F.octet_length(F.col(symbol))
    return ((name != "") & (name != NULL_NAME) & ~name.contains("\0") & (size <= MAX_PARTITION_VALUE_BYTES)
            & (size + 2 * F.regexp_count(name, F.lit(ESCAPED)) <= MAX_NAME_BYTES))


def lake_table(path: str) -> ParquetTable:
    return ParquetTable(path=path, schema=LAKE_SCHEMA, key=["id"], partition_by=["dt", "symbol"],
                        sort_by=["dt", "symbol", "id"])


def split_for_lake(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lake rows with ``dt``, rejects with reason ``bad_partition_value``).

    ``ticks`` are valid ticks; the reject table's other columns, such as the raw
    ``value_text``, are kept on the rejects when present.
    """
    with_dt = ticks.withColumn("dt", F.to_date("event_time"))
    ok = partition_value_ok()
    rows = with_dt.where(ok).select(*LAKE_COLUMNS)
    kept = [F.col(f.name) if f.name in ticks.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in REJECT_SCHEMA.fields if f.name not in ("id", "reason")]
    rejects = with_dt.where(~ok).select("id", F.lit("bad_partition_value").alias("reason"), *kept)
    return rows, rejects


def lake_layout(rows: DataFrame) -> tuple[list, int]:
    """The dates a batch of lake rows touches and the number of tasks to write it with.

    One small aggregate: the dates (one value per day) and an approximate count
    of (dt, symbol) directories, which only sizes the write.
    """
    r = rows.agg(F.collect_set("dt").alias("days"),
                 F.approx_count_distinct(F.struct("dt", "symbol")).alias("dirs"),
                 F.count(F.lit(1)).alias("n")).first()
    return sorted(r["days"]), max(-(-r["dirs"] // DIRECTORIES_PER_TASK), -(-r["n"] // ROWS_PER_TASK))


def write_lake(rows: DataFrame, path: str) -> int:
    """Append lake rows whose id the lake lacks, few files per partition.

    Rows are range-partitioned on (dt, symbol, id): each task writes a few
    neighbouring partition directories, and a hot symbol-day is split across
    tasks by id range instead of landing in one task. The existing ids are
    read only from the batch's date directories. The number of writing tasks
    follows the rows and directories of the batch.
    """
    table = lake_table(path)
    dates, tasks = lake_layout(rows)
    if not dates:
        return 0
    return append_new_rows(table, rows, dates=dates, label="lake",
                           layout=lambda fresh: fresh.repartitionByRange(tasks, "dt", "symbol", "id"))


def lake_files(spark: SparkSession, path: str) -> DataFrame:
    """Number and total size of the data files per ``dt`` and ``symbol``; no file is opened."""
    return lake_table(path).files(spark).groupBy("dt", "symbol").agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes"))


def compact_lake(spark: SparkSession, path: str, first_day: str | dt.date | None = None,
                 last_day: str | dt.date | None = None, target_bytes: int = TARGET_FILE_BYTES) -> list[dt.date]:
    """Rewrite dates that have many small files into few of about ``target_bytes``; returns those dates.

    Only dates where some symbol has more files than its data calls for are rewritten, so
    running again does nothing. The lake can be read meanwhile, and its stream goes on
    afterwards; see :meth:`ParquetTable.replace`.
    """
    # Rounded down: small files take more room than the same rows in a large one.
    pieces = F.greatest(F.lit(1), F.col("bytes") / target_bytes).cast("bigint")
    files = lake_files(spark, path).withColumn("pieces", pieces)
    if first_day is not None:
        files = files.where(F.col("dt") >= F.lit(str(first_day)).cast("date"))
    if last_day is not None:
        files = files.where(F.col("dt") <= F.lit(str(last_day)).cast("date"))
    files = files.persist()
    try:
        days = (files.groupBy("dt").agg(F.max(F.col("n_files") > 2 * F.col("pieces") - 1).alias("many"), F.count(F.lit(1)).alias("dirs"),
                                        F.sum("pieces").alias("pieces")).where("many").collect())
        dates = sorted(r["dt"] for r in days)
        if dates:
            tasks = max(sum(r["pieces"] - r["dirs"] for r in days), sum(r["dirs"] for r in days) // DIRECTORIES_PER_TASK, 1)
            piece = F.pmod(F.xxhash64("id"), F.col("pieces"))

            def merged(rows: DataFrame) -> DataFrame:
                return rows.join(files.select("dt", "symbol", "pieces"), ["dt", "symbol"]).repartition(tasks, "dt", "symbol", piece)

            lake_table(path).replace(spark, dates, merged)
        return dates
    finally:
        files.unpersist()


def read_lake(spark: SparkSession, path: str, first_day: str | dt.date | None = None,
              last_day: str | dt.date | None = None, symbols: Sequence[str] | None = None) -> DataFrame:
    """Lake ticks for ``first_day <= dt <= last_day`` and, when given, the listed symbols."""
    lake = lake_table(path).read(spark)
    if first_day is not None:
        lake = lake.where(F.col("dt") >= F.lit(str(first_day)).cast("date"))
    if last_day is not None:
        lake = lake.where(F.col("dt") <= F.lit(str(last_day)).cast("date"))
    if symbols is not None:
        lake = lake.where(F.col("symbol").isin(list(symbols)))
    return lake.select(*LAKE_COLUMNS)
