"""Carry a table's own columns through an operator that works on one text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import run_folder


def quoted(name: str):
    """A column reference that survives dots and other odd characters in a name."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(docs: DataFrame):
    """A hash of all columns that Spark can hash, to spread rows by."""
    kinds = ((f.name, f.dataType.simpleString()) for f in docs.schema.fields)
    return F.xxhash64(*[quoted(name) for name, kind in kinds if "map<" not in kind and "variant" not in kind])


def carried(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Two columns: ``row``, a struct of every other input column, and ``text``.

    Operators work on these two, so an input column can have any name, also one
    that an operator uses itself.
    """
    others = [quoted(c) for c in docs.columns if c != text_col] or [F.lit(None).cast("int").alias("none")]
    return docs.select(F.struct(*others).alias("row"), quoted(text_col).cast("string").alias("text"))


def with_results(schema: T.StructType, results: str) -> T.StructType:
    """Schema of an operator's output: the carried row, then its results."""
    parsed = T.StructType([schema["row"]])
    for name, kind in (item.rsplit(" ", 1) for item in results.split(", ")):
        parsed = parsed.add(name, T.DataType.fromDDL(kind))
    return parsed


def restored(frame: DataFrame, docs: DataFrame, text_col: str, added: list[str],
             text: str | None = None) -> DataFrame:
    """The input's columns in their order, then ``added``.

    A result replaces an input column of the same name. ``text`` names the result
    that becomes the text column; without it the text column is left out.
    """
    columns = []
    for name in docs.columns:
        if name == text_col:
            if text:
                columns.append(F.col(text).alias(name))
        elif name not in added:
            columns.append(F.col("row").getField(name).alias(name))
    return frame.select(*columns, *[F.col(c) for c in added])


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, which ends its lineage."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
