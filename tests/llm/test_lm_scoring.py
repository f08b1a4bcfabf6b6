"""Word counts and base scores against direct counting; a proper and useful model."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import lm_scoring
from tidemark.llm.attention import WINDOW, AttentionModel
from tidemark.llm.lm_scoring import score_texts
from tidemark.llm.packing import WordEncoder
from tidemark.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def test_overlapping_windows_score_each_id_once_and_sum_to_one():
    rng = np.random.default_rng(0)
    model = AttentionModel.fresh(np.ones(50))
    mixtures = model.mixtures()
    ids = rng.integers(0, 50, 401)
    first = np.array([0, 1, 3, 4, 200, 400])
    chosen = model.score(ids, first, mixtures)
    assert (chosen[1:] > 0).all()
    whole = [model.score(np.append(ids[200:225], i), np.array([0, 25]), mixtures)[-1] for i in range(50)]
    assert math.isclose(sum(whole), 1, rel_tol=1e-4)
    alone = model.score(ids[200:226], np.array([0, 25]), mixtures)
    assert np.allclose(alone[1:], chosen[201:226], atol=1e-6)


def test_places_for_context_only_change_no_other_share():
    model = AttentionModel.fresh(np.ones(50))
    ids = np.random.default_rng(4).integers(0, 50, (3, WINDOW))
    shares = model.forward(ids, 8)[0]
    assert shares.shape == (3, WINDOW - 8, 16)
    assert np.allclose(shares, model.forward(ids)[0][:, 8:], atol=1e-6)


def test_training_lowers_the_loss_and_its_gradient_is_right():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, 20, 100) + 20 * (i % 2) for i in range(80)])
    first = np.arange(0, 8000, 100)
    model = AttentionModel.fresh(np.bincount(ids, minlength=40))
    loss = lambda: -np.log(model.score(ids, first, model.mixtures())[1:first[-1] + 1]).mean()
    before = loss()
    assert model.train([(ids, first)] * 40) == 40 * first[-1]
    assert loss() < before - 0.3

    places = first[:8, None] + np.arange(WINDOW)
    inside = np.ones(places.shape, bool)
    mixtures = model.mixtures()
    slopes = model._slopes(ids[places], ids[places + 1], inside, mixtures * np.float32(1e9), np.full(16, 1e9, np.float32))
    exact = lambda: -np.log((model.forward(ids[places])[0].astype(float) * ((1 - model.smoothing) * mixtures + model.smoothing * model.common[:, None])[ids[places + 1]]).sum(axis=-1)).mean()
    for name in ("query", "key", "value", "out"):
        slope = slopes[name][1]
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight = model.weights[name]
        kept, losses = weight[at], []
        for move in (0.01, -0.01):
            weight[at] = kept + move
            losses.append(exact())
        weight[at] = kept
        assert math.isclose((losses[0] - losses[1]) / 0.02, slope[at], rel_tol=0.05, abs_tol=1e-5), name


def test_counts_base_score_and_held_out_gain(spark, tokenizer):
    rng = random.Random(5)
    topics = [[f"{p}{s}" for p in ps for s in ("ing", "Ed", "é", "er")] for ps in (("walk", "talk", "look"), ("hund", "katz", "maus"))]
    texts = [" ".join(rng.choices(rng.choice(topics), k=rng.randrange(5, 60))) for _ in range(400)] + [None, "", "Unseen zzz"]
    docs = spark.createDataFrame([(i, t, i >= 300, 0) for i, t in enumerate(texts)], "doc_id long, text string, held boolean, chunk int")
    rows = {r.doc_id: r for r in score_texts(docs, docs.where("not held"), tokenizer).collect()}
    assert len(rows) == len(texts)
    words = [WORD.findall(lowered(t)) + [None] for t in texts]
    counts = Counter(w for text in words[:300] for w in text)
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(words):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in text), rel_tol=1e-9)
        assert math.isfinite(rows[i].score) and rows[i].score <= 0
    assert sum(rows[i].score for i in range(300, 400)) > sum(rows[i].base_score for i in range(300, 400))


def test_every_word_of_every_text_is_a_lesson(spark, tokenizer):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Alpha", "beta", "gammatical", "\u1e9e\u1e9e"], k=rng.randrange(400))) for _ in range(60)] + [None, "", "long " * 200_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    encoder = WordEncoder.of(tokenizer)
    ids = {w: np.frombuffer(b, "<u4").tolist() for w in ("alpha", "beta", "gammatical", "\u1e9e\u1e9e", "long") for b in [encoder.words({w})[w]]}
    words = [[i for w in WORD.findall(lowered(t)) for i in ids[w]] for t in texts]
    assert max(map(len, ids.values())) > 1
    lessons = lm_scoring.read_lessons(docs, "text", 4, tokenizer).cache()
    assert sorted(r.ids for r in lessons.where("turn >= 0").collect()) == sorted(words)
    assert lessons.where("turn < 0").count() == 0
    counted = lm_scoring.id_uses(lessons, encoder.tokenizer.get_vocab_size())
    assert (counted == np.bincount([i for w in words for i in w], minlength=len(counted))).all()

    seen = []
    model = AttentionModel.fresh(np.ones(encoder.tokenizer.get_vocab_size()))
    flat = np.array([i for w in words for i in w])
    stream = lm_scoring.stream(flat, np.cumsum([0] + [len(w) for w in words]), encoder.boundary())
    seen.append(model.train([stream]))
    assert seen == [sum(map(len, words)) + len(texts)]
    uses = np.bincount(stream[0][1:], minlength=encoder.tokenizer.get_vocab_size())
    trained = lm_scoring.train_model(lessons, uses, encoder.boundary())
    cost = lambda m: -np.log(m.score(*stream, m.mixtures())[1:]).mean()
    assert cost(trained) < cost(AttentionModel.fresh(uses)) + 0.01
    lessons.unpersist()


def test_nothing_to_learn_from(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, docs.limit(0), tokenizer).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.base_score == 0 and math.isfinite(row.score)
    assert score_texts(docs.limit(0), docs, tokenizer).collect() == []


def test_few_encoded_words_are_kept_between_calls(tokenizer):
    encoder = WordEncoder(tokenizer)
    for low in range(0, 5000, 1000):
        words = {f"w{i}é" for i in range(low, low + 1000)}
        known = encoder.words(words, 1500)
        assert all(known[w] for w in words) and len(encoder.spaced) <= 2500


def test_stored_words_spell_texts_as_the_tokenizer_does(tokenizer, monkeypatch):
    monkeypatch.setattr(lm_scoring, "STORED_WORDS", 1500)
    store, encoder = lm_scoring.WordStore(tokenizer), WordEncoder(tokenizer)
    for low in [*range(0, 5000, 1000), 0]:
        texts = [f"common w{i}é  x{i}, common" for i in range(low, low + 1000)] + [None, ""]
        words = split_words(pa.array(texts))
        ids, begins = store.spell(words, *lm_scoring.distinct(words.hashes()))
        spelled = [w for t in texts for w in WORD.findall(t or "")]
        known = encoder.words(set(spelled))
        assert ids.tobytes() == b"".join(known[w] for w in spelled)
        assert np.diff(begins).tolist() == [len(known[w]) // 4 for w in spelled]
        assert len(store.rows) == len(store.hashes) == len(store.begins) - 1 <= 1500 + 2001
