"""Prepare documents for training: five stages from raw texts to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it
kept. Between stages the documents are written as Parquet to the shared folder, so a lost
executor costs one stage's work at most. All but the last keep the columns of the
documents; the last returns the pieces of every document with their token ids, sequence
and offset.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_id import UNDETERMINED, identify_languages, train_filter
from tidemark.llm.packing import pack_sequences, token_pieces
from tidemark.llm.rows import written
from tidemark.llm.secret_scan import scan_secrets
from tidemark.llm.simhash import keep_one_of_each_group
from tidemark.llm.substring_dedup import remove_repeated_passages


# Share of a text's n-grams that its language must know. Clean texts have 0.4 or more, letter noise 0.17 or less.
LEAST_EVIDENCE = 0.2
# Shorter texts have too few n-grams to be judged by them.
JUDGED_CHARS = 50


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Documents with their new text and its length."""
    new = docs.withColumn("text", F.col(text))
    return (new.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in columns else new).select(columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, and longer ones that hardly share an n-gram with any labelled language.

    Where no document is labelled there is nothing to compare with, so all texts with letters stay.
    """
    model = train_filter(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("evidence") >= LEAST_EVIDENCE) | (F.length("text") < JUDGED_CHARS)
    return identify_languages(docs, model).where((F.col("lang_pred") != UNDETERMINED) & known).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle=3, distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that other places share; every document stays."""
    return _with_text(remove_repeated_passages(docs, window=35), "text", docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder."""
    return _with_text(scan_secrets(docs), "redacted", docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, with the tokenizer in TOKENIZER_DIR.

    The token ids are written once and join their pieces after packing, whose rounds move
    only lengths.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", with_ids=True)
    pieces = written(pieces.withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    places = pack_sequences(pieces.select("item", "length"), 1024)
    return pieces.join(places.drop("length"), "item").drop("item")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", near_duplicates),
    ("substring dedup", repeated_passages),
    ("secret scan", secrets),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
