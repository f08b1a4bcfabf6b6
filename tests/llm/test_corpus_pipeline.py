"""The whole pipeline over a small table with every case that a stage decides on.

Texts are random words and credentials are made up for the test.
"""

import os
import random
from collections import defaultdict

import corpus_pipeline
from tidemark.llm.packing import WordEncoder


def test_language_stage_goes_by_evidence(spark):
    """Long letter noise goes; short texts stay, and so does every text with letters where none is labelled."""
    rng = random.Random(4)
    words = ["harbour", "window", "little", "morning", "garden", "people", "summer", "letter"]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(40)] + ["ok", "".join(rng.choices("qxzjvkw ", k=300)), "12 34", None]
    docs = spark.createDataFrame([(i, t, "en" if i < 30 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    stage = dict(corpus_pipeline.STAGES)["language ID"]
    assert {r.doc_id for r in stage(spark, docs, "").collect()} == set(range(41))
    unlabelled = docs.drop("lang").selectExpr("*", "cast(null as string) as lang")
    assert {r.doc_id for r in stage(spark, unlabelled, "").collect()} == set(range(42))
    assert stage(spark, docs.limit(0), "").collect() == []


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    passage = " ".join(word() for _ in range(40))
    body = lambda: " ".join(word() for _ in range(80))
    copied = body()
    key = "f00dfeed" * 4
    texts = [body(), copied, copied, f"{body()} {passage} {word()}", f"{word()} {passage} {body()}", f"{body()} token = \"{key}\"", "123 456", None]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    left = {r.doc_id: r for r in kept.collect()}
    assert set(left) == {0, 1, 3, 4, 5}
    assert left[0].text == texts[0] and left[1].text == copied
    assert all(passage not in r.text and len(r.text.split()) == 81 for r in (left[3], left[4]))
    assert key not in left[5].text
    assert all(r.n_chars == len(r.text) for r in left.values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left)
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id]) and r.length == len(r.ids)
        sequences[r.sequence_id] += r.ids
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        by_doc[r.doc_id] += r.ids
    tokenizer = WordEncoder.of(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").tokenizer
    assert all(tokenizer.decode(ids[:-1]) == left[i].text for i, ids in by_doc.items())
