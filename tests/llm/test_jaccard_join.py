"""Similar groups against a comparison of all pairs of shingle sets."""

import random

from tidemark.llm.jaccard_join import similar_text_groups

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, k):
    words = (text or "").translate(_LOWER).encode().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def by_all_pairs(rows, k, percent):
    sets = [(i, shingles(t, k)) for i, t in rows]
    root = list(range(len(rows)))
    for x, (_, a) in enumerate(sets):
        for y in range(x):
            b = sets[y][1]
            if a and b and root[x] != root[y] and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[x], root[y]
                root = [new if r == old else r for r in root]
    least = {}
    for r, (i, _) in zip(root, sets):
        if i is not None:
            least[r] = min(i, least.get(r, i))
    return sorted(((i, len(s), least.get(r)) for r, (i, s) in zip(root, sets)), key=str)


def result(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 3
    return words


def test_groups_of_edited_copies(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "W7"]
    rows, notice = [], [rng.choice(vocabulary) for _ in range(25)]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.randrange(1, 9)):
            rows.append(" ".join(edited(rng, base, rng.randrange(0, 4)) + notice * rng.randrange(2)))
    rows = list(enumerate(rng.sample(rows, len(rows))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for k, percent in ((4, 85), (5, 80), (2, 60)):
        assert result(similar_text_groups(docs, shingle=k, percent=percent)) == by_all_pairs(rows, k, percent)


def test_long_lists_meet_block_by_block(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.jaccard_join.BLOCK_NODES", 7)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(90)]
    rows = [(i, " ".join(edited(rng, base, rng.randrange(1, 4)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(similar_text_groups(docs, shingle=4, percent=85)) == by_all_pairs(rows, 4, 85)


def test_odd_rows(spark):
    long = " ".join(f"x{i % 977}y{i % 31}" for i in range(60_000))
    rows = [(4, None), (5, ""), (6, " \t\n"), (7, "One two"), (2, "one TWO"), (2, "one TWO"), (None, "one two"), (None, "alone here"),
            (9, long), (8, long + " end"), (1, "two one")]
    docs = spark.createDataFrame([(i, t, {"k": "v"}, 1) for i, t in rows], "doc_id long, text string, token map<string,string>, node int")
    got = similar_text_groups(docs, shingle=4, percent=85)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert result(got) == by_all_pairs(rows, 4, 85)
    assert similar_text_groups(docs.limit(0)).collect() == []
