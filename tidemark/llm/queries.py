"""Corpus jobs over a folder of tables, each taking ``(spark, data_dir)``.

Every job reads its whole table and returns one digest row per input row; the
operators behind them return the texts, spans and files themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import encode, id_digests
from tidemark.llm.collocations import collocations
from tidemark.llm.jaccard_join import similar_text_groups
from tidemark.llm.language_id import identify_languages, train_filter
from tidemark.llm.lm_scoring import score_texts
from tidemark.llm.packing import pack_sequences, token_pieces
from tidemark.llm.periodic_runs import collapse_runs
from tidemark.llm.secret_scan import KINDS, scan_secrets
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.span_hashes import compare_with_edited
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.topk import top_inner_products
from tidemark.llm.warc import archive_captures


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", *columns)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur elsewhere are gone."""
    kept = remove_repeated_passages(_documents(spark, data_dir), window=35, single_spaces=True)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "removed_spans")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = _documents(spark, data_dir, "lang").withColumn("part", F.crc32(F.col("doc_id").cast("string")) % 4)
    model = train_filter(docs.where("part <> 2"))
    return (identify_languages(docs.select("doc_id", "text", "part"), model)
            .select("doc_id", (F.col("part") == 2).alias("held_out"), "lang_pred", "score", "evidence"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups by SimHash of 3-word shingles, linked within 2 bits."""
    return near_duplicate_groups(_documents(spark, data_dir), shingle=3, distance=2)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in every document, with counts of the fixed patterns."""
    found = scan_secrets(_documents(spark, data_dir)).select("doc_id", "findings")

    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f.kind != "literal")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack_sequences(token_pieces(_documents(spark, data_dir), path), 1024)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list what the archives hold."""
    index = archive_captures(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "position")


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document."""
    return compare_with_edited(_documents(spark, data_dir))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def language_model_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every document; a seventh of the documents is held out from learning."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return (score_texts(docs, docs.where("not held_out"), path)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def byte_bpe_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a multilingual byte-level vocabulary and decode it again."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return id_digests(encode(_documents(spark, data_dir), path), path)


def similar_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_text_groups(_documents(spark, data_dir), shingle=4, percent=85)


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of 2 to 4 words of every language."""
    return collocations(_documents(spark, data_dir, "lang"), longest=4, least=30, top=2000)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it holds, the longest one, and digests.

    ``runs_sha256`` covers the list of runs and ``collapsed_sha256`` the text with every run cut to one round.
    """
    found = collapse_runs(docs).withColumn("best", F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
