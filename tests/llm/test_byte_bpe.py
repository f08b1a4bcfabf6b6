"""Ids against the tiktoken library, and an exact round trip."""

import os
import random
import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from tidemark.llm import byte_bpe
from tidemark.llm.byte_bpe import decode, encode, id_digests, read_ranks

#: The splitting that the vocabulary was published with.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_multi_50k.tiktoken"


def test_ids_and_round_trip(spark, path):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(1)
    bits = ["the", "Word", " ", "  ", "\n", " ", "é", "'s", "12", "!?", "\t", "漢字", "😀", "ungen", "thtion", " ", "x" * 30, "\x1c", "\u200b"]
    texts = [None, "", "aaaaaaa"] + ["".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    encoded = encode(docs, path, frequent=20).persist()
    digests = {r.doc_id: r for r in id_digests(encoded, path).collect()}
    for row in decode(encoded, path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        found = digests[row.doc_id]
        assert found.n_tokens == len(row.ids) and found.decoded_sha256 == sha256(text.encode()).hexdigest()
        assert found.ids_sha256 == sha256(",".join(map(str, row.ids)).encode()).hexdigest()


def test_repeated_rows_clashing_columns_and_no_rows(spark, path):
    docs = spark.createDataFrame([(None, "a b", 1), (None, "a b", 1), (2, None, None)], "known long, text string, word int")
    rows = encode(docs, path, frequent=0).collect()
    assert sorted((r.known is None, r.word, len(r.ids)) for r in rows if r.ids) == [(True, 1, 2)] * 2 and len(rows) == 3
    assert encode(docs.limit(0), path).columns == ["known", "word", "ids"]
    assert encode(docs.limit(0), path).collect() == []


def test_stored_words_are_found_in_little_memory():
    words = [f"w{i}é" for i in range(20_000)]
    stored = byte_bpe.EncodedWords(pa.table({"word": words, "ids": pa.array([[i, i + 1] for i in range(20_000)], pa.list_(pa.int32()))}))
    stored.rows(pa.array(["w"]))
    tracemalloc.start()
    again = byte_bpe.EncodedWords(stored.table)
    assert again.rows(pa.array(["w7é", "none", "w19999é", ""])).tolist() == [7, -1, 19_999, -1]
    flat, begins = again.ids
    assert flat[begins[7]:begins[8]].tolist() == [7, 8]
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * len(words)
    assert byte_bpe.EncodedWords(stored.table.slice(0, 0)).rows(pa.array(["a"])).tolist() == [-1]


def test_many_words_and_long_ones_are_merged_in_little_memory(path):
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(4)
    words = ["".join(rng.choices("ab eéhtn漢xX", k=rng.randrange(1, 20))) for _ in range(20_000)]
    words += ["x" * 999, "ab" * 500, " " * 77, "".join(rng.choices("abcdefghijklmnop", k=4000))]
    merges = byte_bpe.Merges.of(path)
    tracemalloc.start()
    ids, begins = merges.encode(pa.array(words))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 150 * len("".join(words).encode())
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [library.encode_ordinary(w) for w in words]
    assert merges.encode(pa.array([], pa.string()))[1].tolist() == [0]
