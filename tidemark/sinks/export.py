"""Copy the tick table into day files for analysis, run after run, with replayed ticks stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import TICK_SCHEMA
from tidemark.sinks.keyed import DATE_PARTITION, JdbcTable, ParquetTable, append_new_rows, range_predicates

# Ticks that agree in these columns are copies of one tick; null equals null and NaN equals NaN.
CONTENT = ["symbol", "price", "source", "event_time", "ingest_ts"]
RUN_SCHEMA = T.StructType([T.StructField("last_id", T.LongType())])


def day_files_at(path: str) -> ParquetTable:
    """Exported ticks in one directory per UTC date of their event time."""
    return ParquetTable(path=path, schema=TICK_SCHEMA, key=["id"], sort_by=["symbol", "event_time"], date_of="event_time")


def read_inserted(spark: SparkSession, table: JdbcTable | ParquetTable, after: int | None) -> DataFrame:
    """The table's rows with an id above ``after``; a relational table is read over several connections."""
    if isinstance(table, ParquetTable):
        rows = table.read(spark)
        return rows if after is None else rows.where(F.col("id") > after)
    low, high = table.read(spark).agg(F.min("id"), F.max("id")).first()
    ranges = [] if low is None else [(low if after is None else after + 1, high)]
    return table.read(spark, range_predicates(ranges, table.num_partitions))


def export_ticks(ticks: DataFrame, days: ParquetTable) -> int:
    """Add ticks to the day files, one per group of copies; returns how many were added.

    The copy with the smallest id stays. A tick whose original was exported before is left
    out, so any number of runs over rows in order of insertion gives the same files as one,
    and a run that is repeated or stopped midway adds what is missing and no more.
    """
    spark = ticks.sparkSession
    others = [f.name for f in TICK_SCHEMA.fields if f.name not in CONTENT]
    single = ticks.groupBy(*CONTENT).agg(F.min(F.struct(*others)).alias("first")).select(*CONTENT, *[F.col(f"first.{c}").alias(c) for c in others])
    dates = sorted(r[0] for r in ticks.select(F.to_date("event_time")).distinct().collect())
    known = days.stored(spark, dates).select(*CONTENT).alias("k")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"k.{c}")) for c in CONTENT]
    fresh = single.alias("t").join(known, same, "left_anti")
    return append_new_rows(days, fresh, dates=dates, label="day files")


def export_inserted(spark: SparkSession, table: JdbcTable | ParquetTable, days: ParquetTable) -> int:
    """Export the ticks inserted since the last complete run; returns how many were added.

    A run notes the greatest id it read once its ticks are stored, in a folder beside the dates.
    """
    notes = ParquetTable(path=f"{days.path}/_runs", schema=RUN_SCHEMA, key=["last_id"])
    after = notes.read(spark).agg(F.max("last_id")).first()[0]
    rows = read_inserted(spark, table, after)
    last = rows.agg(F.max("id")).first()[0]
    if last is None:
        return 0
    # Rows inserted from now on belong to the next run.
    added = export_ticks(rows.where(F.col("id") <= last), days)
    notes.write(spark.createDataFrame([(last,)], RUN_SCHEMA))
    return added


def exported_ticks(spark: SparkSession, days: ParquetTable) -> DataFrame:
    """The day files read back, with their date ``dt``."""
    return days.stored(spark).select(*TICK_SCHEMA.names, DATE_PARTITION)


# --- reference SQL (DuckDB dialect) -------------------------------------------

EXPORTED_TICKS_SQL = """
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS dt FROM price_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, price, source, event_time, ingest_ts ORDER BY id) = 1
"""
