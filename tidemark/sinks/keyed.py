"""Tables with a primary key that only grow, and a replay-safe append into them.

Spark has no upsert for JDBC or plain Parquet, and a write can be retried
after a partial failure. :func:`append_new_rows` therefore drops rows whose key
the table already holds before appending, so replaying a batch stores nothing
twice. The existing keys are read only inside the batch's bounds (an id range
per topic partition, a window range, a date range), which the source prunes.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import use_few_listing_tasks

log = logging.getLogger("tidemark.sinks")

# First and last id, both inclusive.
IdRanges = list[tuple[int, int]]


# Date partition column of keyed tables (hidden for tick and bar tables).
DATE_PARTITION = "dt"
# Up to this many dates, a lookup lists only those date directories; beyond it,
# the whole table is listed and pruned by a filter on the date column.
MAX_LISTED_DATES = 64
# Rewritten dates lie in folders of their own, which scans of the table's folder skip.
COPIES, COPY_INDEX = "_copies", "index"
COPY_SCHEMA = "day date, folder string, number bigint"
# Columns of Spark's binary file source, which opens a file only for its content.
FILE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                            T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


@dataclass
class ParquetTable:
    """A keyed table stored as Parquet files under ``path``.

    With ``date_of`` set (a timestamp column such as ``event_time``), files are
    partitioned by that column's UTC date; a table already partitioned by a
    ``dt`` column (the lake) is dated too. Key lookups of a batch then list and
    read only the date directories the batch touches, not the whole table.
    """

    path: str
    schema: T.StructType
    key: list[str]
    partition_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    date_of: str | None = None

    def _stored_schema(self) -> T.StructType:
        if not self.date_of:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField(DATE_PARTITION, T.DateType())])

    @property
    def dated(self) -> bool:
        return bool(self.date_of) or DATE_PARTITION in self.partition_by

    def stored(self, spark: SparkSession, dates: list | None = None) -> DataFrame:
        """The files' rows (with the hidden date column when there is one), optionally of some dates."""
        return reduce(DataFrame.unionByName, self.scans(spark, dates))

    def files(self, spark: SparkSession) -> DataFrame:
        """One row per data file: its ``path``, its ``length`` in bytes and its partition columns; no file is opened."""
        return reduce(DataFrame.unionByName, self.scans(spark, files=True)).drop("modificationTime", "content")

    def scans(self, spark: SparkSession, dates: list | None = None, files: bool = False) -> list[DataFrame]:
        """One scan per folder that holds rows: the table's own, then those of rewritten dates.

        With ``files``, the scans tell of the data files instead of their rows.
        """
        moved = self.rewritten(spark)
        if not moved:
            return [self._scan(spark, self.path, dates, files)]
        own = self._scan(spark, self.path, None if dates is None else [d for d in dates if d not in moved], files)
        if dates is None:
            own = own.where(~F.col(DATE_PARTITION).isin([F.lit(d) for d in moved]))
        wanted = moved if dates is None else {d: moved[d] for d in dates if d in moved}
        folders = {folder: [d for d in wanted if wanted[d] == folder] for folder in sorted(set(wanted.values()))}
        return [own, *[self._scan(spark, folder, days, files) for folder, days in folders.items()]]

    def _scan(self, spark: SparkSession, folder: str, dates: list | None, files: bool = False) -> DataFrame:
        """A folder's rows or files; up to ``MAX_LISTED_DATES`` dates, only their directories are listed."""
        schema = self._stored_schema()
        if files:
            schema = T.StructType(FILE_SCHEMA.fields + [f for f in schema if f.name in (DATE_PARTITION, *self.partition_by)])
        if dates is not None and not dates:
            return spark.createDataFrame([], schema)
        use_few_listing_tasks(spark)
        reader, path = spark.read.schema(schema).format("binaryFile" if files else "parquet"), folder
        if dates is not None and len(dates) <= MAX_LISTED_DATES:
            listed = ",".join(sorted({str(d) for d in dates}))
            reader, path = reader.option("basePath", folder), f"{folder}/{DATE_PARTITION}={{{listed}}}"
        try:
            rows = reader.load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return spark.createDataFrame([], schema)
            raise
        if dates is not None and len(dates) > MAX_LISTED_DATES:
            rows = rows.where(F.col(DATE_PARTITION).isin([F.lit(d) for d in dates]))
        return rows

    def rewritten(self, spark: SparkSession) -> dict[dt.date, str]:
        """Dates whose rows were replaced, with the folder that holds each date now."""
        if not self.dated:
            return {}
        try:
            copies = spark.read.schema(COPY_SCHEMA).parquet(f"{self.path}/{COPIES}/{COPY_INDEX}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return {}
            raise
        newest = copies.groupBy("day").agg(F.max_by("folder", "number").alias("folder"))
        return {r["day"]: f"{self.path}/{COPIES}/{r['folder']}" for r in newest.collect()}

    def replace(self, spark: SparkSession, dates: list, rows: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``rows(old rows)`` in place of all rows of some dates of a dated table.

        The new rows go to a folder of their own, which readers and writers use for these dates
        from then on. It counts only once it is complete and listed, so a run that stops
        midway changes nothing. Old files stay for readers that still use them; storage
        rules may remove them. Rows added by others meanwhile stop the replacement.
        """
        before = self._files(spark, dates)
        name = uuid.uuid4().hex
        self._append(rows(self.stored(spark, dates)), f"{self.path}/{COPIES}/{name}")
        if self._files(spark, dates) != before:
            raise RuntimeError(f"{self.path}: rows were added to dates being rewritten; run again")
        index = f"{self.path}/{COPIES}/{COPY_INDEX}"
        number = spark.read.schema(COPY_SCHEMA).parquet(index).agg(F.max("number")).first()[0] + 1 if self.rewritten(spark) else 0
        (spark.createDataFrame([(d, name, number) for d in dates], COPY_SCHEMA).coalesce(1).write.mode("append").parquet(index))

    def _files(self, spark: SparkSession, dates: list) -> set[str]:
        return {f for scan in self.scans(spark, dates) for f in scan.inputFiles()}

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows; an absent table reads as empty."""
        return self.stored(spark).select(*[f.name for f in self.schema.fields])

    def read_keys(self, spark: SparkSession, bounds: Column | IdRanges | None = None,
                  dates: list | None = None) -> DataFrame:
        """Keys of the stored rows inside ``bounds``, reading only the given dates of a dated table."""
        if dates is not None and not dates:
            return spark.createDataFrame([], self._stored_schema()).select(*self.key)
        rows = self.stored(spark, dates if self.dated else None)
        if bounds is not None:
            rows = rows.where(in_bounds(bounds))
        return rows.select(*self.key)

    def write(self, rows: DataFrame) -> None:
        """Append rows; files are sorted by ``sort_by`` so min/max statistics prune reads."""
        moved = self.rewritten(rows.sparkSession)
        if not moved:
            return self._append(rows, self.path)
        day = F.to_date(self.date_of) if self.date_of else F.col(DATE_PARTITION)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in rows.select(day).distinct().collect()]
            for folder in sorted({moved.get(d, self.path) for d in days}):
                here = [F.lit(d) for d in days if moved.get(d, self.path) == folder]
                self._append(rows.where(day.isin(here)), folder)
        finally:
            rows.unpersist()

    def _append(self, rows: DataFrame, folder: str) -> None:
        out = rows.select(*[f.name for f in self.schema.fields])
        partitions = list(self.partition_by)
        if self.date_of:
            out = out.withColumn(DATE_PARTITION, F.to_date(self.date_of))
            partitions = [DATE_PARTITION] + partitions
        if self.sort_by or partitions:
            out = out.sortWithinPartitions(*partitions, *[c for c in self.sort_by if c not in partitions])
        writer = out.write.mode("append")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.parquet(folder)


@dataclass
class JdbcTable:
    """A keyed relational table reached over JDBC.

    ``properties`` carries the driver, user and password. Writes use
    ``batchsize`` rows per statement batch and at most ``num_partitions``
    parallel connections.
    """

    url: str
    table: str
    schema: T.StructType
    key: list[str]
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000
    num_partitions: int = 8

    def read(self, spark: SparkSession, predicates: list[str] | None = None) -> DataFrame:
        """The table's rows, over one connection per predicate when some are given."""
        if predicates:
            return spark.read.jdbc(self.url, self.table, predicates=predicates, properties=self.properties)
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader.load()

    def read_keys(self, spark: SparkSession, bounds: Column | IdRanges | None = None,
                  dates: list | None = None) -> DataFrame:
        """Keys inside ``bounds``, which become the WHERE clause in the database.

        Id ranges are shared out over up to ``num_partitions`` connections.
        """
        if bounds is not None and not isinstance(bounds, Column):
            return self.read(spark, range_predicates(bounds, self.num_partitions)).select(*self.key)
        rows = self.read(spark)
        if bounds is not None:
            rows = rows.where(bounds)
        return rows.select(*self.key)

    def write(self, rows: DataFrame) -> None:
        writer = (rows.select(*[f.name for f in self.schema.fields]).coalesce(self.num_partitions)
                  .write.format("jdbc").mode("append").option("url", self.url)
                  .option("dbtable", self.table).option("batchsize", str(self.batch_size))
                  .option("isolationLevel", "READ_COMMITTED"))
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()


def id_bounds(rows: DataFrame, id_col: str = "id", shift: int = 48) -> IdRanges:
    """First and last id of ``rows`` per topic partition.

    Ids carry their topic partition in the high bits, so the ranges are few
    (one per partition) and tight, and the stored side is read only there.
    """
    ranges = (rows.groupBy(F.shiftright(F.col(id_col), shift).alias("_p"))
              .agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).collect())
    return [(int(r["lo"]), int(r["hi"])) for r in ranges]


def in_bounds(bounds: Column | IdRanges) -> Column:
    """A condition for rows inside ``bounds``, given as one already or as id ranges."""
    return bounds if isinstance(bounds, Column) else reduce(or_, [F.col("id").between(*r) for r in bounds], F.lit(False))


def range_predicates(ranges: IdRanges, connections: int) -> list[str]:
    """SQL conditions that share the ids of some ranges out evenly, one for each connection at most."""
    share = -(-sum(high - low + 1 for low, high in ranges) // connections)
    parts, room = [[]], share
    for low, high in sorted(ranges):
        while low <= high:
            if not room:
                parts.append([])
                room = share
            end = min(high, low + room - 1)
            parts[-1].append(f"id BETWEEN {low} AND {end}")
            room -= end - low + 1
            low = end + 1
    return [" OR ".join(part) for part in parts if part] or ["1 = 0"]


def append_new_rows(table: ParquetTable | JdbcTable, rows: DataFrame,
                    bounds: Column | IdRanges | None = None, label: str = "",
                    layout: Callable[[DataFrame], DataFrame] | None = None,
                    dates: list | None = None,
                    publish: Callable[[DataFrame], object] | None = None) -> int:
    """Append the rows whose key the table lacks; return how many were written.

    Rows are first made unique by key. The batch is computed once: it is
    persisted for counting and writing, then released. Empty batches write
    nothing. ``layout`` repartitions the new rows just before the write;
    ``dates`` limits the lookup to those dates of a dated table. ``publish`` gets the new
    rows, with all their columns, before they are written.
    """
    spark = rows.sparkSession
    unique = rows.dropDuplicates(table.key)
    stored = table.read_keys(spark, bounds, dates)
    fresh = unique.join(stored, table.key, "left_anti")
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = fresh.count()
        if n and publish:
            publish(fresh)
        if n:
            table.write(layout(fresh) if layout else fresh)
        log.info("%s: wrote %d rows", label or getattr(table, "path", getattr(table, "table", "")), n)
        return n
    finally:
        fresh.unpersist()
