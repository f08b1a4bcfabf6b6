"""tidemark: market price ticks on Spark, in batch and in streaming.

The library turns landed exchange quotes and topic records into validated
ticks, watermarked per-symbol time bars, a partitioned Parquet lake and
relational tables, and computes the price dashboard's figures (latest price,
percent change, trend, range, candles, freshness) as lazy DataFrames.

Layout:

- ``functions``: column expressions (JSON codecs, time conversion, formatting).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``sources`` / ``sinks``: readers and replay-safe writers.
- ``plans``: multi-operator batch jobs (dashboard refresh, quote polling,
  backfills) and the ``(spark, data_dir)`` job catalogue.
- ``streaming``: Structured Streaming ingest queries.
"""

__version__ = "0.1.0"
