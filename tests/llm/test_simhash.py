"""Fingerprints and groups against direct computation over all pairs."""

import random

import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import fingerprint_groups, keep_one_of_each_group, near_duplicate_groups, simhash


def direct(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [words[i:i + k] for i in range(len(words) - k + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints, distance):
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_of_any_text():
    rng = random.Random(5)
    long = " ".join(rng.choice(["Ab", "é", "cd", "E"]) for _ in range(700))
    for text in (None, "", "  ", "One", "one two", "A b C", "a b c\td e", long):
        assert simhash(text, 3) == direct(text)


def test_groups_within_two_bits(spark):
    rng = random.Random(8)
    prints = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            prints.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4)))
    signed = [p - (p >> 63 << 64) for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed] * 2, "simhash long")
    got = {r.simhash % 2**64: r.root for r in fingerprint_groups(rows, 2).collect()}
    want = least_reachable(sorted(prints), 2)
    assert len(got) == len(prints)
    groups = lambda of: {frozenset(p for p in of if of[p] == r) for r in set(of.values())}
    assert groups(got) == groups(want)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (900, 901), (901, 900)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {901: 900}


def test_documents_with_copies_nulls_and_odd_ids(spark):
    rows = [(5, "one two three four"), (3, "One two THREE four"), (None, "one two three four"), (9, None), (8, ""),
            (8, ""), (7, "something else entirely here"), (None, "no id at all for this")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, root int")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 3), (3, 3), (5, 3), (7, 7), (8, 8), (8, 8), (9, 8)]
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 7, 8]
    assert near_duplicate_groups(docs.limit(0)).collect() == []
    assert keep_one_of_each_group(docs.limit(0)).collect() == []
