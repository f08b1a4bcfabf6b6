"""Runs against direct search over all starts and periods."""

import random

import numpy as np

from tidemark.llm.periodic_runs import collapse_runs, find_runs
from tidemark.llm.queries import run_digests


def direct(words, min_length=6, min_rounds=4):
    found = {}
    for p in range(1, len(words) // min_rounds + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(min_length, min_rounds * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(rng, size):
    words = []
    while len(words) < size:
        words += [rng.randrange(3) for _ in range(rng.randrange(1, 6))] * rng.randrange(1, 7)
    return words[:size]


def test_all_runs_of_repetitive_words():
    rng = random.Random(13)
    for size in [0, 1, 5, 6, 7] + [rng.randrange(8, 120) for _ in range(400)]:
        words = repetitive(rng, size)
        assert find_runs(np.array(words, np.int64)) == direct(words)
        assert find_runs(np.array(words, np.int64), 4, 2) == direct(words, 4, 2)


def test_long_texts():
    assert find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]
    round_ = np.random.default_rng(1).integers(0, 5000, 9000)
    assert find_runs(np.concatenate([[7, 7], np.tile(round_, 11), [8]])) == direct_tail(round_)


def direct_tail(round_):
    # The two words before the repeated part do not continue it, nor does the word after it.
    assert round_[-1] != 7 and round_[0] != 8
    return [(2, 99_000, 9000)]


def test_rows_keep_their_columns(spark):
    rows = [(1, "so so so so so so\tgood", {"a": 1}), (2, None, None), (3, "", None), (4, " no  runs here ", None), (4, " no  runs here ", None),
            (None, "x a b a b a b a b a y", None), (5, "é é é é é É", None)]
    docs = spark.createDataFrame([(i, t, m, 0) for i, t, m in rows], "doc_id long, text string, row map<string,int>, runs int")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "row", "runs"]
    assert sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in got.collect()), key=str) == sorted([
        (1, "so good", [(0, 6, 1)]), (2, None, []), (3, "", []), (4, "no runs here", []), (4, "no runs here", []),
        (None, "x a b y", [(1, 9, 2)]), (5, "é é é é é É", [])], key=str)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_digests(spark):
    from hashlib import sha256
    rng = random.Random(2)
    texts = [None, "", "plain words only"] + [" ".join(map(str, repetitive(rng, rng.randrange(5, 90)))) for _ in range(60)]
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = direct(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        r = got[i]
        assert (r.start, r.length, r.period, r.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()
