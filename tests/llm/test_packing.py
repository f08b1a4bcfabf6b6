"""Token ids against the whole-text tokenizer; sequences against their rules and lower bound."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import packing
from tidemark.llm.packing import WordEncoder, pack_sequences, token_pieces


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def whole(path, text):
    return WordEncoder.of(path).tokenizer.encode(text, add_special_tokens=False).ids


def test_word_by_word_ids_equal_whole_text_ids(tokenizer):
    rng = random.Random(4)
    bits = ["a", "Word", " ", "  ", "\n", " \n ", " ", "　", "é", "'s", "12", "!?", "<|endoftext|>", "\t", "漢字", "\x1c", "​", " naïve,", " Straße.", " the", " ÷x", " ªº"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(3000)]
    got = [np.frombuffer(b, "<u4").tolist() for b in WordEncoder.of(tokenizer).encode(texts)]
    assert got == [whole(tokenizer, t) for t in texts]


def test_pieces_and_sequences(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BINS", 60)
    rng = random.Random(6)
    texts = [None, "", "one"] + [" ".join(rng.choices(["alpha", "beta", "ga"], k=rng.randrange(90))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bin int")
    rows = pack_sequences(token_pieces(docs, tokenizer, capacity=32), 32).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = whole(tokenizer, text or "") + [2]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 32)))
        assert all(r.length == 32 for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own)
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 32
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 32 + 2


def test_empty_table_and_repeated_rows(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    rows = pack_sequences(token_pieces(docs, tokenizer)).collect()
    assert len(rows) == 3 and len({r.sequence_id for r in rows}) == 1 and len({r.offset for r in rows}) == 3
    assert pack_sequences(token_pieces(docs.limit(0), tokenizer)).collect() == []
