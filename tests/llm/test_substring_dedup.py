"""Passage removal against a direct count of every window."""

import random
import re
from collections import Counter

from tidemark.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def check(spark, texts, window):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, chunk long")
    rows = remove_repeated_passages(docs, window=window, single_spaces=True).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in rows}
    assert got == dict(enumerate(expected(texts, window)))
    assert all(r.chunk == r.doc_id for r in rows)
    assert all(sum(s.end - s.start for s in r.removed_spans) == r.n_removed for r in rows)


def test_shared_passages_at_every_alignment(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}é" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randrange(0, 90))
        cut = rng.randrange(0, 25)
        at = rng.randrange(0, len(words) + 1)
        texts.append(rng.choice([" ", "\n", "\t ", "\x0b"]).join(words[:at] + passage[cut:cut + 35 + i % 3 - 1] + words[at:]))
    check(spark, texts, 35)


def test_nulls_copies_and_overlapping_repeats(spark):
    text = " ".join(f"x{i % 7}" for i in range(50))
    check(spark, [None, "", " \n", text, text, "a b c", "a b c", "one two " * 40], 6)
    check(spark, [text], 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
