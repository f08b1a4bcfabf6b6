"""Find the phrases whose words stick together, by exact corpus-wide counts.

Every n-gram is hashed from prefix sums of its words' hashes (a rolling polynomial hash).
A fingerprint travels with its count and a pointer to the chunk of texts it comes from.
Only fingerprints that are frequent in all chunks together go back there, where
their occurrences are compared word by word, so n-grams with equal fingerprints are told apart,
and written out as phrases. Rare n-grams never become text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import keyed_groups as kg
from tidemark.llm.rows import row_hash, written
from tidemark.llm.words import Words, mix, sequence_hashes, split_words

PHRASES = "lang string, words int, phrase string, count long"
UNKNOWN = "und"
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
BREAKS = PIECE_ENDS.copy()
BREAKS[list(b" \t")] = True
#: A score is this many times the share of a phrase among the occurrences of its two parts.
SCORE_SCALE = 2_000_000


def word_ids(words: Words) -> tuple[np.ndarray, pa.Array]:
    """A number for every word, equal for equal words only, and the words by number."""
    size = words.ends - words.starts
    ends = np.concatenate([[0], np.cumsum(size)])
    data = words.data[np.repeat(words.starts - ends[:-1], size) + np.arange(ends[-1])]
    texts = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    found = texts.dictionary_encode()
    return np.asarray(found.indices), found.dictionary


class Ngrams:
    """The words of a chunk of texts and where its n-grams lie.

    Pieces end at punctuation and line ends; n-grams stay within one piece of one text.
    """

    def __init__(self, table: pa.Table):
        self.words = split_words(table["text"], lower=True, is_space=BREAKS)
        count = np.diff(self.words.first)
        self.text = np.repeat(np.arange(len(count)), count)
        self.tongue = np.asarray(table["tongue"]).view(np.uint64)[self.text]
        self.piece = np.cumsum(PIECE_ENDS[self.words.data])[self.words.starts] if len(self.text) else self.text
        self.hashes = self.words.hashes()

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and fingerprints of the n-grams of ``n`` words; languages have their own."""
        keys = sequence_hashes(self.hashes, n)
        last = n - 1 + np.arange(len(keys))
        at = np.flatnonzero((self.text[:len(keys)] == self.text[last]) & (self.piece[:len(keys)] == self.piece[last]))
        return at, mix(keys[at] ^ self.tongue[at]) + np.uint64(n)


def exact_counts(at: np.ndarray, keys: np.ndarray, n: int, ids: np.ndarray, tongue: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of every distinct phrase among the n-grams at ``at``, and its count.

    Each n-gram is compared with the first one of its fingerprint, word by word; those that
    differ are grouped again among themselves.
    """
    places, counts = [at[:0]], [at[:0]]
    while len(at):
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        model = at[first][group]
        same = tongue[at] == tongue[model]
        for j in range(n):
            same &= ids[at + j] == ids[model + j]
        places.append(at[first])
        counts.append(np.bincount(group[same], minlength=len(first)))
        at, keys = at[~same], keys[~same]
    return np.concatenate(places), np.concatenate(counts)


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4,
                     least: int = 30) -> DataFrame:
    """Count every phrase of 1 to ``longest`` words that occurs ``least`` times in its language.

    Returns ``lang``, ``words``, ``phrase`` (lower-cased A-Z, words joined by spaces) and
    ``count``, overlapping occurrences included. The row of ``words`` 0 has no phrase and
    counts all word occurrences of the language. A null language is ``und``; null texts
    are empty. Repeated rows count each time, and texts are taken whole.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(row_hash(docs).alias("row"), lang.alias("lang"), F.xxhash64(lang).alias("tongue"), F.col(text_col).cast("string").alias("text"))
    size = kg.layout(texts, "text", chars_per_key=6.5 / longest)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By whole rows: one text may fill a third of the corpus.
    chunks = (texts.select(F.pmod("row", F.lit(size.chunks)).alias("chunk"), "lang", "tongue", "text")
              .repartition(partitions, "chunk"))

    def requests(table: pa.Table) -> pa.Table:
        ngrams = Ngrams(table)
        keys, counts = np.unique(np.concatenate([ngrams.of_length(n)[1] for n in range(1, longest + 1)]), return_counts=True)
        return kg.packed(table["chunk"][0].as_py(), keys, counts.astype(np.uint32), size.buckets, np.uint32)

    def phrases(table: pa.Table, answers: pa.Table) -> pa.Table:
        ngrams, langs = Ngrams(table), table["lang"].combine_chunks()
        ids, names = word_ids(ngrams.words)
        names = [name.decode() for name in names.to_pylist()]
        per_text = np.diff(ngrams.words.first)
        out = [pa.table({"lang": langs, "words": pa.array(np.zeros(len(langs), np.int32)), "phrase": pa.nulls(len(langs), pa.string()),
                         "count": pa.array(per_text, pa.int64())}).group_by(["lang", "words", "phrase"]).aggregate([("count", "sum")])
               .rename_columns(["lang", "words", "phrase", "count"])]
        for n in range(1, longest + 1):
            at, keys = ngrams.of_length(n)
            chosen = kg.totals_of(keys, answers, size.buckets) > 0
            at, counts = exact_counts(at[chosen], keys[chosen], n, ids, ngrams.tongue)
            texts = [" ".join([names[i] for i in run]) for run in ids[at[:, None] + np.arange(n)].tolist()]
            out.append(pa.table({"lang": langs.take(pa.array(ngrams.text[at])), "words": pa.array(np.full(len(at), n, np.int32)),
                                 "phrase": pa.array(texts, pa.string()), "count": pa.array(counts, pa.int64())}))
        return pa.concat_tables(out)

    answers = kg.with_totals(chunks.groupBy("chunk").applyInArrow(requests, kg.REQUEST), least)
    return (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(phrases, PHRASES)
            .groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")).where(f"words = 0 or count >= {int(least)}"))


def _parts(candidates: DataFrame, counted: DataFrame) -> DataFrame:
    """Score every candidate by its weakest cut into a first part and the rest."""
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    known = counted.where("words > 0")
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"cast({SCORE_SCALE} as decimal(10,0)) * cast(a as decimal(20,0)) "
                                          "div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "words", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _swallowed(candidates: DataFrame, longest: int, percent: int) -> DataFrame:
    """Candidates whose words mostly occur inside one longer candidate."""
    def runs(n: int):
        """All runs of ``n`` words of a longer phrase."""
        starts = F.sequence(F.lit(1), F.col("words") - n + 1)
        return F.when(F.col("words") > n, F.transform(starts, lambda i: F.array_join(F.slice(F.split("phrase", " "), i, n), " ")))

    spans = [runs(n) for n in range(2, longest)]
    inner = F.array_distinct(F.flatten(F.array_compact(F.array(*spans)))) if spans else F.array().cast("array<string>")
    longer = (candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (candidates.join(longer, ["lang", "phrase"])
            .where(F.expr(f"100 * cast(longer as decimal(20,0)) >= {int(percent)} * cast(a as decimal(20,0))")).select("lang", "phrase"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30,
                 swallowed_percent: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how firmly their words hold together.

    A phrase that occurs ``a`` times is cut into a first part and the rest, which occur ``l``
    and ``r`` times; its score is floor(2,000,000 * a / (l + r)) at the cut where that is lowest
    (the earliest of such cuts). Phrases of which ``swallowed_percent`` or more lie in one longer
    phrase are left out. Ranks go by score, then ``a`` (both descending), then the phrase's bytes.
    ``n`` counts the language's words. Texts, nulls and repeated rows are taken as in
    :func:`frequent_phrases`; an empty table gives no rows.
    """
    counted = written(frequent_phrases(docs, text_col, lang_col, longest, least), "phrases")
    candidates = counted.where("words > 1").select("lang", "words", "phrase", F.col("count").alias("a"))
    kept = _parts(candidates, counted).join(_swallowed(candidates, longest, swallowed_percent), ["lang", "phrase"], "left_anti")
    # Ranked in parts first, so that no task sorts all phrases of a large language.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counted.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
