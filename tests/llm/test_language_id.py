"""Language prediction on held-out texts of two made-up languages, and odd rows."""

import random

from tidemark.llm.language_id import identify_languages, train_filter

VOCABULARY = {"aa": ["lorem", "dolor", "amet", "sitan"], "bb": ["ostrich", "wörks", "thing", "kýnd"]}


def text(rng, lang, words=12):
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(VOCABULARY[lang]) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(3)
    langs = [rng.choice(["aa", "bb"]) for _ in range(300)]
    known = spark.createDataFrame([(text(rng, l), l) for l in langs] + [(None, "aa"), ("dolor", None)], "text string, lang string")
    model = train_filter(known)
    odd = [(None, None), ("", None), ("12 34 !?", None), ("AMETDOLOR" * 30_000, "aa"), ("q", None)]
    rows = [(text(rng, l), l) for l in langs] + odd
    docs = spark.createDataFrame([(i, t, l, 7) for i, (t, l) in enumerate(rows)], "doc_id long, text string, expected string, score int")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang_pred == l for i, (_, l) in enumerate(rows) if l)
    assert [got[len(langs) + i].lang_pred for i in range(3)] == ["und"] * 3
    assert got[len(rows) - 1].lang_pred in ("aa", "bb")
    assert all(0 <= r.score <= 1 and 0 <= r.evidence <= 1 for r in got.values())


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = train_filter(empty)
    docs = spark.createDataFrame([("hello",)], "text string")
    assert [r.lang_pred for r in identify_languages(docs, model).collect()] == ["und"]
    assert identify_languages(empty, model).collect() == []
