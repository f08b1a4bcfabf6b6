"""The quote poller as a stream: landed replies become keyed tick records.

Replies are read as they land, flattened, filtered to the polling watchlist's
symbols (the watchlists are a static lookup joined to every micro-batch),
parsed and encoded. Error replies go to a quarantine table with their reason.
Records are appended to an outbox keyed by (response_id, pos), so a restart
from the checkpoint neither loses nor repeats a record; with a broker, the
same batch is also published to the topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.quotes import poll_records, quote_response_errors
from tidemark.schemas import TOPIC_RECORD_SCHEMA
from tidemark.sinks.keyed import ParquetTable, append_new_rows
from tidemark.sinks.topic import publish_kafka

QUOTE_TRIGGER = {"processingTime": "2 seconds"}
ERROR_SCHEMA = T.StructType([T.StructField("response_id", T.LongType()),
                             T.StructField("status", T.IntegerType()),
                             T.StructField("reason", T.StringType()),
                             T.StructField("fetched_at", T.TimestampType())])


def quote_tables(root: str) -> tuple[ParquetTable, ParquetTable]:
    """The outbox of published records and the quarantine of error replies, in date directories."""
    return (ParquetTable(path=f"{root}/records", schema=TOPIC_RECORD_SCHEMA, key=["response_id", "pos"],
                         sort_by=["response_id", "pos"], date_of="fetched_at"),
            ParquetTable(path=f"{root}/errors", schema=ERROR_SCHEMA, key=["response_id"], date_of="fetched_at"))


def ingest_replies(replies: DataFrame, watchlists: DataFrame, outbox: ParquetTable, errors: ParquetTable,
                   publish: Callable[[DataFrame], object] | None = None) -> int:
    """Quarantine error replies, publish the other replies' records; return how many were sent.

    Only records that the outbox lacks are published, just before they enter it. A run that
    stops between the two publishes those records again.
    """
    replies = replies.persist()
    try:
        seen = replies.agg(F.min("response_id").alias("lo"), F.max("response_id").alias("hi"),
                           F.collect_set(F.to_date("fetched_at")).alias("days")).first()
        if seen["lo"] is None:
            return 0
        bounds, dates = F.col("response_id").between(seen["lo"], seen["hi"]), sorted(seen["days"])
        append_new_rows(errors, quote_response_errors(replies, keep=("fetched_at",)), bounds, "quote errors", dates=dates)
        return append_new_rows(outbox, poll_records(replies, watchlists, keep_order_columns=True), bounds,
                               "quote records", dates=dates, publish=publish)
    finally:
        replies.unpersist()


def start_quote_ingest(replies: DataFrame, watchlists: DataFrame, root: str, drain: bool = True,
                       kafka: dict | None = None) -> tuple[StreamingQuery, ParquetTable]:
    """Start the poller stream; returns the query and its record outbox.

    ``kafka`` (``bootstrap_servers``, ``topic``) also publishes each batch's
    new records to the broker.
    """
    outbox, errors = quote_tables(root)
    publish = None if kafka is None else lambda rows: publish_kafka(rows, kafka["bootstrap_servers"], kafka["topic"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_replies(batch, watchlists, outbox, errors, publish)

    query = (replies.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(**({"availableNow": True} if drain else QUOTE_TRIGGER)).start())
    return query, outbox
