"""Top-k search against all inner products, with ties, clusters and unusable vectors."""

import math
import random

from tidemark.llm import topk
from tidemark.llm.topk import top_inner_products


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 300)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 40)
    monkeypatch.setattr(topk, "LEAF", 8)
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(900)]
    rows += [(900 + i, rows[3][1]) for i in range(40)] + [(2000, None), (2001, [1.0, None, 0, 0, 0, 0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, []), (None, [1.0] * 6), (2005, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(frame, frame.where("vec_id % 20 = 0"), k=7).collect()}
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows[:940]]
    want = {}
    for i, q in whole:
        if i % 20 == 0:
            ranked = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)
            want |= {(i, n + 1): (j, -s) for n, (s, j) in enumerate(ranked[:7])}
    assert got == want


def test_large_components_take_part(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 30)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 8)
    rng = random.Random(11)
    sizes = [1.0] * 6 + [4e4, 1e9, 1e30, 1e307]
    rows = [(i, [rng.gauss(0, 1) * rng.choice(sizes) for _ in range(3)] if i % 3 else [rng.gauss(0, 1) for _ in range(3)]) for i in range(150)]
    rows += [(150 + i, rows[7][1]) for i in range(10)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(frame, frame.where("vec_id % 5 = 0"), k=7).collect()}
    whole = [(i, [math.floor(64 * x) if abs(x) < 1e300 else 64 * int(x) for x in v]) for i, v in rows]
    want = {}
    for i, q in whole:
        if i % 5 == 0:
            ranked = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)
            want |= {(i, n + 1): (j, -s if -2**63 <= -s < 2**63 else None) for n, (s, j) in enumerate(ranked[:7])}
    assert got == want


def test_few_candidates_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (3, [-2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_inner_products(frame, frame.where("vec_id = 0")).collect()] == [(0, 1, 3, -8192)]
    assert top_inner_products(frame.limit(0), frame.limit(0)).collect() == []
