"""Edited copies, spans and extensions against direct string work."""

import hashlib
import random

from tidemark.llm import keyed_groups
from tidemark.llm.span_hashes import PrefixHashes, code_points, compare_with_edited, likeness


def test_spans_and_extensions():
    rng = random.Random(1)
    a, b = ("".join(rng.choices("ab", k=300)) for _ in range(2))
    own, other = PrefixHashes(code_points(a)), PrefixHashes(code_points(b))
    for _ in range(300):
        i, j, size = rng.randrange(290), rng.randrange(290), rng.randrange(10)
        assert (own.span(i, i + size) == other.span(j, j + size)) == (a[i:i + size] == b[j:j + size])
        same = next((k for k in range(300) if a[i + k:i + k + 1] != b[j + k:j + k + 1] or not a[i + k:i + k + 1]), 300)
        assert own.common_extension(i, other, j) == same


def test_short_texts_resemble_their_edited_copies():
    rng = random.Random(3)
    mark = lambda text: PrefixHashes(code_points(text)).fingerprint()
    for size in range(2, 70):
        letters = rng.sample([chr(c) for c in range(0x4E00, 0x5E00)], 2 * size)
        text, other = "".join(letters[:size]), "".join(letters[size:])
        assert likeness(mark(text), mark(text[:size - size // 2] + other[:size // 2])) > 0.2
        assert likeness(mark(text), mark(text[:size - size // 2])) > 0.2
        assert likeness(mark(text), mark(other)) == 0


def test_every_document_and_its_edited_copy(spark, monkeypatch):
    monkeypatch.setattr(keyed_groups, "MIN_CHUNK_CHARS", 2000)
    monkeypatch.setattr(keyed_groups, "MAX_CHUNK_CHARS", 2000)
    rng = random.Random(2)
    texts = [None, "", "é", "漢字😀"] + ["".join(rng.choices("abcdefgh é😀", k=rng.randrange(400))) for _ in range(120)]
    texts += [texts[-1]]
    ids = rng.sample(range(-50, 9000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, part int")
    got = {r.doc_id: r for r in compare_with_edited(docs).collect()}
    ranked = sorted(zip(ids, texts), reverse=True, key=lambda x: x[0])
    assert len(got) == len(ids)
    for k, (i, text) in enumerate(ranked):
        text, after = text or "", ranked[(k + 1) % len(ranked)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == likeness(got[i].fingerprint, got[i].edited_fingerprint)
        assert (got[i].near_edited == 1) or edited != text
        assert len(text) < 100 or got[i].near_edited > got[i].near_next or text == after
    prints = {}
    assert all(prints.setdefault(t or "", got[i].fingerprint) == got[i].fingerprint for i, t in ranked)
    assert len(set(prints.values())) == len(prints)


def test_repeated_ids_null_ids_and_few_rows(spark):
    docs = spark.createDataFrame([(1, "abcd"), (1, "wxyz"), (None, "long text here"), (1, "wxyz")], "doc_id long, text string")
    assert len(compare_with_edited(docs).collect()) == 4
    alone = compare_with_edited(docs.where("text = 'abcd'")).collect()
    assert alone[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert compare_with_edited(docs.limit(0)).collect() == []
