"""Fixed patterns against their plain definition; literals through constants.

All credentials here are made up for the tests.
"""

import random
import re
from collections import Counter

from tidemark.llm.secret_scan import base_findings, literal_findings, literal_strength, outline, scan_secrets


def plain(text):
    """The three patterns as stated, with failing matches dropped."""
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_fixed_patterns_in_random_texts(spark):
    rng = random.Random(2)
    bits = ["Token", "PASSWORD", "api_key", "apikey", "toKen", "ſecret", " ", "  ", "=", ":", "\"", "'", "é", "abc", "AKIA", "AKIA" + "Z9" * 9, "0a1b2c3d" * 3, "x", "12345", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(400)] + [None, "", "a" * 100_000]
    rows = scan_secrets(spark.createDataFrame([(i, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, findings string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert sorted(base_findings(text)) == sorted(plain(text))
        assert sorted((f.kind, f.start, f.end) for f in row.findings if f.kind != "literal") == sorted(plain(text))
        assert (row.redacted == texts[row.doc_id]) == (not row.findings)


def test_literals_follow_constants():
    text = 'HALF = "q8Zr41Lk"\nother = "plain text"\npassword = HALF + "77xWq2"\ncolour = "d8fk3k2lw9"\n'
    found = {text[a:b] for _, a, b in literal_findings(text)}
    assert found == {"q8Zr41Lk", "77xWq2"}


def test_constants_of_any_number_of_literals():
    parts = [f"k{i}Zq" for i in range(3000)]
    text = 'token = ""\n' + "".join(f'token = token + "{p}"\n' for p in parts)
    assert {text[a:b] for _, a, b in literal_findings(text)} == set(parts)
    assert len(literal_findings(text)) == len(parts)
    doubled = 'a = "x7Qp"\n' + "a = a + a\n" * 3000 + "password = a\n"
    assert [doubled[a:b] for _, a, b in literal_findings(doubled)] == ["x7Qp"]
    plain = 'a = "x"\n' + "a = a + a\n" * 3000 + "password = a\n"
    assert literal_findings(plain) == []


def test_outlines_keep_what_strength_depends_on():
    for value in ("x" * 90, "<" + "a1" * 40 + ">", "example" + "9Z" * 40, "P" + "a" * 70, "a1" * 30 + " " + "b" * 30, "q8Zr41Lk" * 9, "${" + "k" * 50 + "}"):
        assert literal_strength(outline(value), Counter(value)) == literal_strength(value)


def test_clean_texts_are_left_alone(spark):
    texts = ["The token: a sign of thanks.", "key = value", 'password = "changeme"', "monkey: 1234567890abcdef", "see http://a.b/c?token"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert all(r.redacted == r.text for r in scan_secrets(docs).collect() if "changeme" not in r.text)
    assert scan_secrets(docs.limit(0)).collect() == []
