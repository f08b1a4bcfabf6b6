"""Find stretches of a text that repeat the same words over and over, and cut them to one round.

The words of a text are indexed by an enhanced suffix array: its suffixes in order, their
ranks, and the lengths of the prefixes that neighbours share. Suffixes that share a prefix of
d words form an interval. If a suffix and the one d words further on both lie in it, but in
different parts, those d words stand there twice in a row and the pair cannot move right.
For each interval it is enough to test the suffixes outside its largest part against the
ranks of the places d words before and after. Every pair found is then moved left as far as
it goes, which gives the whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.rows import carried, restored, with_results
from tidemark.llm.words import inside_one_text, sequence_hashes, split_words

RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
#: Texts are handled in groups of about this many bytes, whatever the size of a batch.
GROUP_BYTES = 4 << 20


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the rank of each, and the words each shares with the one before it.

    Suffixes are ordered by their first 1, 2, 4, ... words; the ranks of every step then
    give the shared lengths.
    """
    n = len(ids)
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int32)
    steps, width = [rank], 1
    while rank.max(initial=0) < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[:max(n - width, 0)] = rank[width:] + 1
        key = rank.astype(np.int64) * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int32)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        steps.append(rank)
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for i in range(len(steps) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) < n)
        equal = inside[steps[i][a[inside]] == steps[i][b[inside]]]
        shared[equal + 1] += 1 << i
        a[equal] += 1 << i
        b[equal] += 1 << i
    return order, rank.astype(np.int64), shared


def smaller_parts(shared: np.ndarray, deepest: int) -> np.ndarray:
    """All parts of all intervals but each interval's largest.

    Rows: first and end rank of the part, first and end rank of its interval, and the number
    of words that the interval's suffixes share (up to ``deepest``).
    """
    out, open_intervals = [], []
    for at, depth in enumerate(shared.tolist()[1:] + [0], 1):
        low = at - 1
        while open_intervals and open_intervals[-1][0] > depth:
            inner, low, edges = open_intervals.pop()
            if inner <= deepest:
                edges = [low, *edges, at]
                parts = list(zip(edges[:-1], edges[1:]))
                parts.remove(max(parts, key=lambda p: p[1] - p[0]))
                out.extend((a, b, low, at, inner) for a, b in parts)
        if depth:
            if open_intervals and open_intervals[-1][0] == depth:
                open_intervals[-1][2].append(at)
            else:
                open_intervals.append((depth, low, [at]))
    return np.array(out, np.int64).reshape(-1, 5)


def run_start(ids: np.ndarray, start: int, period: int) -> int:
    """How far left the words from ``start`` on keep their period."""
    step = 64
    while start > 0:
        low = max(start - step, 0)
        breaks = np.flatnonzero(ids[low:start] != ids[low + period:start + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1
        start, step = low, step * 2
    return 0


def find_runs(ids: np.ndarray, min_length: int = 6, min_rounds: int = 4) -> list[tuple[int, int, int]]:
    """All maximal runs as (start, length, smallest period), by start, then period.

    A run has ``min_length`` words or more and its period fits ``min_rounds`` times or more
    (two at least).
    """
    n = len(ids)
    if n < min_length:
        return []
    order, rank, shared = suffix_array(ids)
    parts = smaller_parts(shared, n // min_rounds)
    size = parts[:, 1] - parts[:, 0]
    members = np.repeat(parts[:, 0] - np.cumsum(size) + size, size) + np.arange(size.sum())
    low, high, period = (np.repeat(parts[:, i], size) for i in (2, 3, 4))
    place = order[members]
    found = []
    for first, other in ((place, place + period), (place - period, place - period)):
        ok = np.flatnonzero((first >= 0) & (other < n))
        ranks = rank[other[ok]]
        ok = ok[(low[ok] <= ranks) & (ranks < high[ok])]
        start, p = first[ok], period[ok]
        end = start + 2 * p
        turns = (end == n) | (ids[np.minimum(end, n - 1)] != ids[start + p])
        found.append(np.stack([p, start], axis=1)[turns])
    runs, reached = [], {}
    for p, start in np.unique(np.concatenate(found), axis=0).tolist():
        end = start + 2 * p
        # A shorter period already explains the words up to this end.
        if reached.get(end, n) <= start:
            continue
        start = run_start(ids, start, p)
        reached[end] = min(start, reached.get(end, n))
        if end - start >= max(min_length, min_rounds * p):
            runs.append((start, end - start, p))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def may_have_runs(texts: pa.Array, min_length: int, min_rounds: int) -> np.ndarray:
    """Which texts hold the same few words at two places, as every text with a run does."""
    least = min(max(min_length - p, (min_rounds - 1) * p) for p in range(1, min_length + 1))
    words = split_words(texts)
    keys = sequence_hashes(words.hashes(), least)
    at = np.flatnonzero(inside_one_text(words.first, least, len(keys)))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))[at]
    order = np.lexsort((keys[at], text))
    again = (np.diff(text[order]) == 0) & (keys[at][order][1:] == keys[at][order][:-1])
    out = np.zeros(len(texts), bool)
    out[text[order][1:][again]] = True
    return out


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_rounds: int = 4) -> DataFrame:
    """Cut every run of repeated words to its first round.

    A run is a stretch of consecutive words that repeats with a smallest period, ``min_rounds``
    times or more and over ``min_length`` words or more, and that no neighbouring word continues.
    Returns every input row with its columns; the text column holds the kept words, joined by
    single spaces. Added: ``runs`` (start and length in words, period), by start, then period.
    A word stays unless some run holds it after its first round. A null text stays null and has no runs, like an empty one.
    Texts are taken whole and each on its own, so repeated rows give repeated results.
    """
    def run(batches):
        for batch in batches:
            size = np.asarray(pc.binary_length(batch["text"]).fill_null(0)).astype(np.int64)
            groups = np.cumsum(size) // GROUP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low < high:
                    yield collapsed(batch.slice(low, high - low))

    def collapsed(batch):
        texts, runs = [], []
        for text, suspect in zip(batch["text"].to_pylist(), may_have_runs(batch["text"], min_length, min_rounds)):
            words = text.encode().split() if text else []
            found = []
            if suspect:
                numbers = {}
                found = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]), min_length, min_rounds)
            if found:
                gone = np.zeros(len(words), bool)
                for start, length, period in found:
                    gone[start + period:start + length] = True
                words = [words[i] for i in np.flatnonzero(~gone)]
            texts.append(None if text is None else b" ".join(words).decode())
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        return pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), pa.array(runs, _RUN_TYPE)], names=["row", "text", "runs"])

    rows = carried(docs, text_col)
    return restored(rows.mapInArrow(run, with_results(rows.schema, f"text string, {RUNS}")), docs, text_col, ["runs"], text="text")
