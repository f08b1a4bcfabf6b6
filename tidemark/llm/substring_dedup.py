"""Remove word passages that occur more than once in a corpus.

Every text is cut into non-overlapping reference blocks of half a window. Each window
of ``window`` words holds at least one whole block, so two equal windows always show up
as a block of one text met by a rolling probe of the other. The steps:

1. index all reference blocks and probe them with every rolling run of a block's length;
2. extend each hit to the full windows around it and keep those whose word sequence
   occurs elsewhere too;
3. adjoining repeated windows make up maximal exact repeats, whose words are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import keyed_groups as kg
from tidemark.llm.rows import carried, restored, with_results
from tidemark.llm.words import inside_one_text, sequence_hashes, split_words

_BLOCK, _REPEATED = 1, 2
RESULTS = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start:int,end:int>>"


def repeated_or_marked(marks: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Keys that occur at two places or more: in two chunks, or twice in one."""
    return (count > 1) | (np.bitwise_or.reduceat(marks, begin) & _REPEATED > 0)


def probed_blocks(marks: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Keys of reference blocks that another place holds as well."""
    return repeated_or_marked(marks, begin, count) & (np.bitwise_or.reduceat(marks, begin) & _BLOCK > 0)


def _distinct(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, begin, count = kg.occurrences(keys)
    if not len(keys):
        return keys, marks
    return keys[order][begin], np.bitwise_or.reduceat(marks[order], begin) | np.where(count > 1, _REPEATED, 0).astype(np.uint8)


def _cover(starts: np.ndarray, length: int) -> np.ndarray:
    """Which places lie within ``length`` places from a marked start."""
    sums = np.concatenate([[0], np.cumsum(starts)])
    at = np.arange(1, len(starts) + 1)
    return sums[at] > sums[np.maximum(at - length, 0)]


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = 35,
                             single_spaces: bool = False) -> DataFrame:
    """Remove each word covered by a window of words that also starts anywhere else.

    Returns every input row with its columns; the text column holds the kept words,
    joined by single spaces, or the unchanged text where nothing was removed (its words
    joined by single spaces too, if ``single_spaces``). Added:
    ``n_words``, ``n_removed`` and ``removed_spans`` (word positions, end exclusive), the
    maximal repeats. Every row is a text of its own, whatever its other columns hold, so
    all copies of a passage go. A null text stays null and has no words; texts shorter
    than a window keep all their words.

    Text is shuffled once: all three steps group the same exchange, columns and all, so
    Spark reuses it. Keys travel packed (see :mod:`keyed_groups`). The comparison
    is by 64-bit hashes of word sequences within a bucket of the key space.
    """
    block = (window + 1) // 2
    size = kg.layout(docs, text_col)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (carried(docs, text_col)
              .withColumn("chunk", F.pmod(F.xxhash64("row", "text"), F.lit(size.chunks)))
              .repartition(partitions, "chunk"))

    def probes(table: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        keys = sequence_hashes(words.hashes(), block)
        inside = inside_one_text(words.first, block, len(keys))
        place = np.arange(len(keys)) - np.repeat(words.first[:-1], np.diff(words.first))[:len(keys)]
        marks = np.where(place % block == 0, _BLOCK, 0).astype(np.uint8)
        return kg.packed(table["chunk"][0].as_py(), *_distinct(keys[inside], marks[inside]), size.buckets, np.uint32)

    def windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(table) or not len(hits):
            return kg.no_requests()
        words = split_words(table["text"])
        hashes = words.hashes()
        keys = sequence_hashes(hashes, window)
        found = kg.among(sequence_hashes(hashes, block).astype(np.uint32), kg.gathered(hits, np.uint32))
        reach = _cover(found[::-1], window - block + 1)[::-1][:len(keys)]
        keys = keys[reach & inside_one_text(words.first, window, len(keys))]
        return kg.packed(table["chunk"][0].as_py(), *_distinct(keys, np.zeros(len(keys), np.uint8)), size.buckets)

    def cleaned(table: pa.Table, repeats: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        keys = sequence_hashes(words.hashes(), window)
        repeated = np.zeros(len(words.starts), bool)
        repeated[:len(keys)] = kg.among(keys, kg.gathered(repeats)) & inside_one_text(words.first, window, len(keys))
        gone = _cover(repeated, window)
        texts, spans, removed = table["text"].to_pylist(), [], []
        for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
            cut = gone[low:high]
            removed.append(int(cut.sum()))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], cut.view(np.int8), [0]]))) if removed[-1] else cut[:0]
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            if removed[-1]:
                all_words = texts[i].encode().split()
                texts[i] = b" ".join(all_words[k] for k in np.flatnonzero(~cut)).decode()
            elif single_spaces and texts[i]:
                texts[i] = b" ".join(texts[i].encode().split()).decode()
        return pa.table({"row": table["row"], "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "removed_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    requests = chunks.groupBy("chunk").applyInArrow(probes, kg.REQUEST)
    hits = kg.answers(requests, probed_blocks, np.uint32)
    candidates = chunks.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(windows, kg.REQUEST)
    repeats = kg.answers(candidates, repeated_or_marked)
    result = (chunks.groupBy("chunk").cogroup(repeats.groupBy("chunk"))
              .applyInArrow(cleaned, with_results(chunks.schema, RESULTS)))
    return restored(result, docs, text_col, ["n_words", "n_removed", "removed_spans"], text="text")
