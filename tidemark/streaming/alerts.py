"""Price-jump alerts: closed bars whose mean jumps against the symbol's previous bar.

Each symbol's last usable mean is kept as state of the query, so the alerts do not depend on
how closed bars are spread over triggers, and a restart continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.schemas import BAR_KEY
from tidemark.sinks.keyed import ParquetTable, append_new_rows
from tidemark.streaming.ingest import BAR_TRIGGER, BAR_WIDTH, WATERMARK_DELAY, stream_bars

JUMP_PERCENT = 5.0
ALERT_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("window_start", T.TimestampType()),
                             T.StructField("avg_price", T.DoubleType()), T.StructField("prev_price", T.DoubleType()),
                             T.StructField("change_pct", T.DoubleType())])
# The only state store that keeps the values of a stateful processor.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def alert_table_at(path: str) -> ParquetTable:
    """Alert table keyed by (symbol, window_start), in date directories of window_start."""
    return ParquetTable(path=path, schema=ALERT_SCHEMA, key=list(BAR_KEY), date_of="window_start")


class PriceJumps(StatefulProcessor):
    """Compares a symbol's closed bars with the one before, the last bar of earlier triggers included.

    Bars with a NaN, infinite, zero or negative mean raise no alert and are no bar's previous one.
    """

    def __init__(self, percent: float):
        self.percent = percent

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last_price = handle.getValueState("last_price", "price double")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        bars = pd.concat([part[["symbol", "window_start", "avg_price"]] for part in rows])
        bars = bars[np.isfinite(bars.avg_price) & (bars.avg_price > 0)].sort_values("window_start")
        if len(bars):
            before = self.last_price.get()[0] if self.last_price.exists() else None
            bars["prev_price"] = bars.avg_price.shift(1).fillna(before if before is not None else np.nan)
            bars["change_pct"] = (bars.avg_price - bars.prev_price) / bars.prev_price * 100
            self.last_price.update((float(bars.avg_price.iloc[-1]),))
            yield bars[bars.change_pct.abs() >= self.percent]

    def close(self) -> None:
        pass


def start_jump_alerts(records: DataFrame, table: ParquetTable, checkpoint: str, percent: float = JUMP_PERCENT,
                      trigger: dict | None = None, width: str = BAR_WIDTH, delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Append an alert to ``table`` when a bar closes ``percent`` or more above or below the one before."""
    spark = records.sparkSession

    def each_batch(alerts: DataFrame, batch_id: int) -> None:
        append_new_rows(table, alerts, label="price alerts")

    alerts = (stream_bars(records, width, delay).groupBy("symbol")
              .transformWithStateInPandas(PriceJumps(percent), ALERT_SCHEMA, "Append", "None"))
    writer = (alerts.writeStream.outputMode("append").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or BAR_TRIGGER)))
    name, provider = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        # The query takes its settings when it starts.
        return writer.start()
    finally:
        spark.conf.set(name, before)
