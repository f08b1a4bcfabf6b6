"""Phrases against direct counting of every n-gram."""

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm.collocations import collocations, exact_counts

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, longest=4, least=30, percent=80, top=2000):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= percent * a and inside(q) for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_every_phrase_of_odd_texts(spark):
    rng = random.Random(4)
    words = ["New", "york", "Été", "of", "the", "a", "a", "state", " ", "straße", "x-y"]
    ends = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "; ", "\x0b"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(1, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " . ,"), ("fr", "too rare to matter"), ("en", "a " * 20_000), ("de", rows[0][1])]
    rows += [("en", "in the state of new york the state of new york")] * 40
    docs = spark.createDataFrame([(l, t, {"a": 1}, 2) for l, t in rows], "lang string, text string, phrase map<string,int>, count int")
    for options in ({}, {"longest": 3, "least": 5, "percent": 50, "top": 20}, {"longest": 2, "least": 2}):
        named = {"swallowed_percent" if k == "percent" else k: v for k, v in options.items()}
        assert sorted(tuple(r) for r in collocations(docs, **named).collect()) == direct(rows, **options)
    assert collocations(docs.limit(0)).collect() == []


def test_equal_fingerprints_are_told_apart():
    ids = np.array([1, 2, 1, 2, 3, 4, 1, 2])
    at = np.array([0, 2, 4, 6])
    places, counts = exact_counts(at, np.zeros(4, np.uint64), 2, ids, np.zeros(8, np.uint64))
    assert dict(zip(places.tolist(), counts.tolist())) == {0: 3, 4: 1}


def test_scores_of_huge_counts_are_exact(spark):
    from tidemark.llm.collocations import _parts
    a = 3 * 10**17 + 1
    counted = spark.createDataFrame([("en", 2, "b c", a), ("en", 1, "b", 2 * a + 5), ("en", 1, "c", a + 3)], "lang string, words int, phrase string, count long")
    row = _parts(counted.where("words = 2").withColumnRenamed("count", "a"), counted).first()
    assert row.score == 2_000_000 * a // (3 * a + 8)
