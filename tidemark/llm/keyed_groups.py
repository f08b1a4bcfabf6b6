"""Find keys that occur in many places, with one packed row per chunk and bucket.

Every window of every text has a key, so sending a row per key would outweigh the
corpus. Instead each chunk of documents sends its distinct keys, packed per bucket of
the key space; a bucket decides which keys matter and answers each chunk with its own.
Distinct keys are taken before the shuffle, so a key that fills a third of the corpus
costs one entry per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = "chunk long, bucket long, keys binary, marks binary"
ANSWER = "chunk long, keys binary"
#: A chunk is one Python task's working set; it grows with the square root of the
#: corpus, so chunks and buckets grow alike and packed rows stay well filled.
MIN_CHUNK_CHARS, MAX_CHUNK_CHARS = 2_000_000, 100_000_000
BUCKET_KEYS = 2_000_000


@dataclass(frozen=True)
class Layout:
    """Numbers of document chunks and key buckets for a corpus."""

    chunks: int
    buckets: int


def layout(docs: DataFrame, text_col: str, chars_per_key: float = 5.0) -> Layout:
    """Size chunks and buckets from the corpus's total text length (one aggregate row)."""
    total = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    chunk = min(max(MIN_CHUNK_CHARS, 64 * total**0.5), MAX_CHUNK_CHARS)
    return Layout(int(total // chunk) + 1, int(total / chars_per_key // BUCKET_KEYS) + 1)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The part of the key space, one of ``buckets`` equal ones, that each key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def packed(chunk: int, keys: np.ndarray, marks: np.ndarray, buckets: int, kind=np.uint64) -> pa.Table:
    """Request rows of one chunk: its distinct keys by bucket, with their marks.

    ``kind`` uint32 keeps half of each key, for questions whose answers are checked again.
    """
    bucket = bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    keys, marks = keys[order].astype(kind), marks[order]
    filled = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[b], cuts[b + 1]) for b in filled]
    return pa.table({"chunk": pa.array(np.full(len(filled), chunk), pa.int64()),
                     "bucket": pa.array(filled, pa.int64()),
                     "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                     "marks": pa.array([marks[p].tobytes() for p in parts], pa.binary())})


def no_requests() -> pa.Table:
    return packed(0, np.zeros(0, np.uint64), np.zeros(0, np.uint8), 1)


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order of ``keys``, where each distinct key begins in it, and how often it occurs."""
    order = np.argsort(keys)
    ranked = keys[order]
    begin = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order, begin, np.diff(np.append(begin, len(keys)))


def answers(requests: DataFrame, chosen, kind=np.uint64) -> DataFrame:
    """Answer every chunk with those of its keys that ``chosen`` picks in their bucket.

    ``chosen(marks, begin, count)`` sees the marks sorted by key and returns a boolean
    per distinct key.
    """
    def answer(table: pa.Table) -> pa.Table:
        blobs = table["keys"].to_pylist()
        keys = np.frombuffer(b"".join(blobs), kind)
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8)
        order, begin, count = occurrences(keys)
        picked = np.zeros(len(keys), bool)
        picked[order] = np.repeat(chosen(marks[order], begin, count), count)
        cuts = np.cumsum([0] + [len(b) // np.dtype(kind).itemsize for b in blobs])
        found = [keys[a:b][picked[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        out = pa.table({"chunk": table["chunk"], "keys": pa.array(found, pa.binary())})
        return out.filter(pa.array([len(f) > 0 for f in found], pa.bool_()))

    return requests.groupBy("bucket").applyInArrow(answer, ANSWER)


def gathered(table: pa.Table, kind=np.uint64) -> np.ndarray:
    """All keys answered to a chunk, sorted."""
    return np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), kind))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


COUNTED = "chunk long, bucket long, keys binary, counts binary"


def short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """What a key is known by once it was packed in half: its bucket and its lower half."""
    return bucket_of(keys, buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def with_totals(requests: DataFrame, least: int) -> DataFrame:
    """Answer every chunk with those of its keys that occur ``least`` times or more in all, and their totals.

    Requests are packed in half (``kind`` uint32) and their marks are uint32 counts. Keys that
    agree in :func:`short` share a total, so a total may be too high but never too low, and
    every chunk gets the same one.
    """
    def answer(table: pa.Table) -> pa.Table:
        blobs = table["keys"].to_pylist()
        keys = np.frombuffer(b"".join(blobs), np.uint32)
        order, begin, count = occurrences(keys)
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint32)[order]
        totals = np.zeros(len(keys), np.int64)
        totals[order] = np.repeat(np.add.reduceat(marks, begin, dtype=np.int64), count)
        picked = totals >= least
        cuts = np.cumsum([0] + [len(b) // 4 for b in blobs])
        parts = [(slice(a, b), picked[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        out = pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                        "keys": pa.array([keys[p][k].tobytes() for p, k in parts], pa.binary()),
                        "counts": pa.array([totals[p][k].tobytes() for p, k in parts], pa.binary())})
        return out.filter(pa.array([bool(k.any()) for _, k in parts], pa.bool_()))

    return requests.groupBy("bucket").applyInArrow(answer, COUNTED)


def totals_of(keys: np.ndarray, answered: pa.Table, buckets: int) -> np.ndarray:
    """The total answered for each of a chunk's keys, 0 for those left out."""
    if not len(answered) or not len(keys):
        return np.zeros(len(keys), np.int64)
    halves = [np.frombuffer(k, np.uint32) for k in answered["keys"].to_pylist()]
    bucket = np.repeat(np.asarray(answered["bucket"]).astype(np.uint64), [len(h) for h in halves])
    known = bucket << np.uint64(32) | np.concatenate(halves)
    totals = np.frombuffer(b"".join(answered["counts"].to_pylist()), np.int64)
    order = np.argsort(known)
    known, totals = known[order], totals[order]
    wanted = short(keys, buckets)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, totals[at], 0)
