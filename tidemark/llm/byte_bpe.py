"""Byte-level BPE encoding and decoding.

A word begins as its bytes. Step by step, the neighbouring pair with the lowest rank is
merged until no pair has one, in arrays and for many words at once: the distinct ones of a
thousand texts. Frequent words can be merged beforehand and looked up. Decoding concatenates the binary piece of each id.
"""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import carried, quoted, restored, with_results, written
from tidemark.llm.words import Words, spelled, text_buffer

#: The tokenizer's splitting into words; white space as Unicode has it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Merges:
    """The vocabulary's merges in arrays; it must hold every single byte."""

    loaded: dict[str, Merges] = {}

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.size = max(ranks.values()) + 1
        self.pieces = pa.array(list(ranks), pa.binary())
        self.numbers = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        halves = ((ranks.get(piece[:k]), ranks.get(piece[k:]), rank) for piece, rank in ranks.items() for k in range(1, len(piece)))
        joins = np.fromiter(chain.from_iterable(h for h in halves if None not in h), np.int64).reshape(-1, 3)
        left, right, self.joined = joins[np.argsort(joins[:, 0] * self.size + joins[:, 1])].T
        self.pairs = left * self.size + right
        # Merging such a piece never makes way for a merge of lower rank.
        self.firm = np.ones(self.size, bool)
        self.firm[left[self.joined < left]] = self.firm[right[self.joined < right]] = False

    @classmethod
    def of(cls, path: str) -> Merges:
        """The process's merges for a file, loaded once."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def _ranks(self, parts: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of each part at ``at`` joined with the next of its word, ``size`` if they don't join."""
        after = np.minimum(at + 1, len(parts) - 1)
        pair = parts[at] * self.size + parts[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (word[at] == word[after]) & (after > at), self.joined[found], self.size)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, joined, and where each word's begin, closed by their number.

        Each step merges in every word the leftmost pair of its lowest rank, and with it the
        pairs of the same rank that would be merged next.
        """
        data, ends = text_buffer(words)
        whole = pc.index_in(words.cast(pa.binary()), value_set=self.pieces)
        single = np.flatnonzero(whole.is_valid())
        done = [(single, self.numbers[whole.drop_null().to_numpy()])]
        word = np.repeat(np.arange(len(words)), np.diff(ends))
        split = np.asarray(whole.is_null())[word]
        word, parts = word[split], self.single[data[split]]
        ranks = self._ranks(parts, word, np.arange(len(parts)))
        while len(parts):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(word)))
            over = least == self.size
            if over.any():
                done.append((word[over], parts[over]))
                word, parts, ranks, least = word[~over], parts[~over], ranks[~over], least[~over]
            at = np.flatnonzero(ranks == least)
            # Of pairs that overlap, every second one is left after the merges before it.
            row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[((at - row) % 2 == 0) & (self.firm[ranks[at]] | (np.diff(word[at], prepend=-1) > 0))]
            parts[at] = ranks[at]
            stay = np.ones(len(parts), bool)
            stay[at + 1] = False
            word, parts, ranks = word[stay], parts[stay], ranks[stay]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self._ranks(parts, word, changed)
        word, parts = map(np.concatenate, zip(*done))
        return parts[np.argsort(word, kind="stable")].astype(np.int32), np.append(0, np.cumsum(np.bincount(word, minlength=len(words))))


def frequent_words(texts: DataFrame, most: int) -> DataFrame:
    """Distinct words of all texts from the lowest frequency on that leaves at most ``most`` of them."""
    def count(batches):
        find = regex.compile(SPLIT).findall
        for batch in batches:
            for low in range(0, len(batch), 1000):
                words = pa.array(chain.from_iterable(map(find, batch["text"].slice(low, 1000).drop_null().to_pylist())), pa.string())
                seen = words.value_counts()
                yield pa.RecordBatch.from_arrays([seen.field("values"), seen.field("counts")], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = written(counted.withColumn("level", F.floor(F.log2("n") * 8)), "words")
    total, lowest = 0, None
    for level, words in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += words
        if total > most:
            break
        lowest = level
    return counted.where(F.col("level") >= F.lit(lowest)).select("word")


@dataclass
class EncodedWords:
    """A table of ``word`` and ``ids``, searched by the words' hashes; it stays in arrays, which take little memory."""

    table: pa.Table

    @cached_property
    def words(self) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *self.table["word"].chunks])

    @cached_property
    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes in order, and the row of each."""
        found = word_hashes(self.words)
        order = np.argsort(found)
        return found[order], order

    @cached_property
    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """All ids, joined, and where each row's ids begin, closed by their number."""
        column = self.table["ids"]
        return np.concatenate([np.zeros(0, "<i4"), *(c.flatten().to_numpy() for c in column.chunks)]), np.append(0, np.cumsum(pc.list_value_length(column)))

    def rows(self, wanted: pa.Array) -> np.ndarray:
        """The row of each wanted word, -1 for a word that the table lacks."""
        known, order = self.hashes
        if not len(known) or not len(wanted):
            return np.full(len(wanted), -1)
        row = order[np.minimum(np.searchsorted(known, word_hashes(wanted)), len(known) - 1)]
        return np.where(pc.equal(self.words.take(pa.array(row)), wanted), row, -1)


def word_hashes(words: pa.Array) -> np.ndarray:
    data, ends = text_buffer(words)
    return Words(data, ends[:-1], ends[1:], ends).hashes()


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", frequent: int = 0) -> DataFrame:
    """Replace the text column by ``ids``, the token ids of every text, without special tokens.

    Null counts as empty. With ``frequent``, at most so many words, counted over all texts, are
    encoded beforehand and sent to every task. That takes memory in each of them and a pass over
    the texts; it pays where few words make up most of the texts, and changes no result.
    """
    rows = carried(docs, text_col)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge(batches):
        for batch in batches:
            ids, begins = Merges.of(ranks_path).encode(batch["word"])
            yield pa.RecordBatch.from_arrays([batch["word"], pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids))], ["word", "ids"])

    words = pa.table({"word": pa.array([], pa.string()), "ids": pa.array([], pa.list_(pa.int32()))})
    if frequent:
        common = frequent_words(rows, frequent).repartition(partitions, "word").mapInArrow(merge, "word string, ids array<int>")
        words = written(common, "encoded-words").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(EncodedWords(words))

    def look_up(batches):
        stored, merges, find = sent.value, Merges.of(ranks_path), regex.compile(SPLIT).findall
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                texts = [find(text or "") for text in part["text"].to_pylist()]
                first = np.cumsum([0, *map(len, texts)])
                words = pa.array(chain.from_iterable(texts), pa.string()).dictionary_encode()
                del texts
                row = stored.rows(words.dictionary)
                known, begins = spelled(*stored.ids, row[row >= 0])
                others, further = merges.encode(words.dictionary.filter(pa.array(row < 0)))
                place = np.empty(len(row), np.int64)
                place[np.argsort(row < 0, kind="stable")] = np.arange(len(row))
                ids, ends = spelled(np.concatenate([known, others]), np.append(begins, begins[-1] + further[1:]), place[words.indices.to_numpy()])
                yield pa.RecordBatch.from_arrays([part["row"], pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids, pa.int32()))], ["row", "ids"])

    return restored(rows.mapInArrow(look_up, with_results(rows.schema, "ids array<int>")), docs, text_col, ["ids"])


@dataclass
class Pieces:
    """The bytes and the decimal text of every id; a Python worker builds them once for all its tasks."""

    ranks_path: str

    @cached_property
    def bytes(self) -> pa.Array:
        ranks = read_ranks(self.ranks_path)
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        return pa.array(pieces, pa.binary())

    @cached_property
    def numbers(self) -> pa.Array:
        return pa.array([str(i).encode() for i in range(len(self.bytes))], pa.binary())


def joined(ids: pa.ListArray, pieces: pa.Array, separator: bytes = b"") -> pa.Array:
    """One binary value per list of ids: their pieces, in order."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(ids).fill_null(0)))])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten())), separator)


def decode(frame: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for; no ids or null give none."""
    sent = frame.sparkSession.sparkContext.broadcast(Pieces(ranks_path))
    kept = [quoted(c) for c in frame.columns if c != "decoded"]
    rows = frame.select(F.struct(*kept).alias("row"), quoted(ids_col).alias("ids"))

    def run(batches):
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                yield pa.RecordBatch.from_arrays([part["row"], joined(part["ids"], sent.value.bytes)], names=["row", "decoded"])

    return rows.mapInArrow(run, with_results(rows.schema, "decoded binary")).select("row.*", "decoded")


def id_digests(frame: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, ``n_tokens``, and SHA-256 of its ids (decimal, joined by commas) and of its decoded bytes."""
    sent = frame.sparkSession.sparkContext.broadcast(Pieces(ranks_path))

    def run(batches):
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = [[hashlib.sha256(t).hexdigest() for t in joined(part["ids"], *how).to_pylist()]
                         for how in ((sent.value.numbers, b","), (sent.value.bytes,))]
                yield pa.RecordBatch.from_arrays([part[key], pc.list_value_length(part["ids"]).cast(pa.int64()), *map(pa.array, texts)],
                                                 names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = frame.select(key).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return frame.select(key, "ids").mapInArrow(run, schema)
