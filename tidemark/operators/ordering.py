"""Positions in a global order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows are bucketed by the first characters of the ordering string. Buckets
# sort like the strings they hold, so a row's position is the number of rows in
# earlier buckets plus its rank inside its own bucket.
PREFIX_CHARS = 2


def with_text_position(df: DataFrame, column: str, name: str = "pos", start: int = 1) -> DataFrame:
    """Add the 1-based (or ``start``-based) position of each row in ascending order of ``column``.

    ``column`` holds distinct, non-null strings, compared by their UTF-8 bytes
    (Spark's string order). Ranking runs per prefix bucket; only the bucket
    counts, one row per prefix, are ranked together.
    """
    bucketed = df.withColumn("_bucket", F.substring(F.col(column), 1, PREFIX_CHARS))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(column)))
    return (bucketed.withColumn("_rank", in_bucket)
            .join(offsets, "_bucket")
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_rank")
                               + F.lit(start - 1)).cast("long"))
            .drop("_bucket", "_rank", "_before"))
