"""The ingest fan-out: tick, bar and lake queries from one stream definition.

Each query has its own checkpoint under ``checkpoint_root`` and recovers on
its own; Spark does not share the source scan between them, which keeps a slow
sink from holding back the others. Running continuously, the job ends when
any query ends (a failure in one stops all, so the scheduler restarts them
together from their checkpoints).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import BAR_SCHEMA, BAR_KEY, REJECT_SCHEMA, TICK_SCHEMA
from tidemark.sinks.keyed import JdbcTable, ParquetTable
from tidemark.streaming.ingest import (BAR_TRIGGER, DRAIN, LAKE_TRIGGER, TICK_TRIGGER, LateDrops, SinkCounts,
                                       start_bar_ingest, start_lake_ingest, start_tick_ingest)


def tick_table_at(path: str) -> ParquetTable:
    """Tick table keyed by id, in date directories of event_time, files sorted by id.

    A batch's id lookups read only its own dates, and id ranges skip row groups.
    """
    return ParquetTable(path=path, schema=TICK_SCHEMA, key=["id"], sort_by=["id"], date_of="event_time")


def bar_table_at(path: str) -> ParquetTable:
    """Bar table keyed by (symbol, window_start), in date directories of window_start."""
    return ParquetTable(path=path, schema=BAR_SCHEMA, key=list(BAR_KEY), sort_by=["window_start", "symbol"],
                        date_of="window_start")


def reject_table_at(path: str) -> ParquetTable:
    """Rejected records keyed by id, with the reason and the raw record, in date directories of arrival."""
    return ParquetTable(path=path, schema=REJECT_SCHEMA, key=["id"], sort_by=["id"], date_of="arrived")


@dataclass
class IngestPipeline:
    """Sinks and checkpoints of one ingest deployment."""

    tick_table: ParquetTable | JdbcTable
    bar_table: ParquetTable | JdbcTable
    lake_path: str
    reject_table: ParquetTable | JdbcTable | None
    checkpoint_root: str
    processed_at: object = None
    counts: SinkCounts = field(default_factory=SinkCounts)
    # The lake query's rejects. Two queries must not append to one folder at the same time.
    lake_reject_table: ParquetTable | JdbcTable | None = None

    @classmethod
    def under(cls, root: str, processed_at=None) -> "IngestPipeline":
        """A deployment whose tables, lake and checkpoints all live under ``root``."""
        return cls(tick_table=tick_table_at(f"{root}/ticks"), bar_table=bar_table_at(f"{root}/bars"),
                   lake_path=f"{root}/lake", reject_table=reject_table_at(f"{root}/rejects"),
                   checkpoint_root=f"{root}/checkpoints", processed_at=processed_at,
                   lake_reject_table=reject_table_at(f"{root}/lake-rejects"))

    def stored_rejects(self, spark: SparkSession) -> DataFrame:
        """Rejects of the tick and lake queries, each record once."""
        tables = [t.read(spark) for t in (self.reject_table, self.lake_reject_table) if t is not None]
        if not tables:
            return spark.createDataFrame([], REJECT_SCHEMA)
        return reduce(DataFrame.unionByName, tables).dropDuplicates(["id"])

    def start(self, records: DataFrame, drain: bool = False,
              sinks: tuple[str, ...] = ("ticks", "bars", "lake")) -> list[StreamingQuery]:
        """Start the chosen queries over ``records``; ``drain`` consumes what is there and stops."""
        queries = []
        if "ticks" in sinks:
            queries.append(start_tick_ingest(records, self.tick_table, self.reject_table,
                                             f"{self.checkpoint_root}/ticks", self.processed_at,
                                             DRAIN if drain else TICK_TRIGGER, self.counts))
        if "bars" in sinks:
            queries.append(start_bar_ingest(records, self.bar_table, f"{self.checkpoint_root}/bars",
                                            DRAIN if drain else BAR_TRIGGER, self.counts))
        if "lake" in sinks:
            queries.append(start_lake_ingest(records, self.lake_path, self.lake_reject_table,
                                             f"{self.checkpoint_root}/lake",
                                             DRAIN if drain else LAKE_TRIGGER, self.counts))
        return queries

    def drain(self, records: DataFrame, sinks: tuple[str, ...] = ("ticks", "bars", "lake")
              ) -> list[StreamingQuery]:
        """Consume everything available in every chosen query, then stop them.

        The bar query's rows dropped behind the watermark are added to the
        counts as ``rows_dropped_by_watermark``.
        """
        streams, drops = records.sparkSession.streams, LateDrops()
        streams.addListener(drops)
        try:
            queries = self.start(records, drain=True, sinks=sinks)
            try:
                for q in queries:
                    q.awaitTermination()
            finally:
                for q in queries:
                    q.stop()
            dropped = sum(drops.total(q) for q in queries)
        finally:
            streams.removeListener(drops)
        for q in queries:
            if q.exception() is not None:
                raise RuntimeError(f"ingest query failed: {q.exception()}")
        if "bars" in sinks:
            self.counts.add("bars", -1, "rows_dropped_by_watermark", dropped)
        return queries


def run_until_any_ends(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one of these queries ends, then stop the others; re-raise a failure.

    Only the given queries count, whatever else has ended in the session.
    """
    try:
        while queries and all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"ingest query {q.name or q.id} failed: {q.exception()}")
