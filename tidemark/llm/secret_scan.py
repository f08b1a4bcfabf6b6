"""Find credentials in texts that mix prose, source code and configuration.

Three fixed patterns come first: assignments to telling names, cloud access keys and long
hexadecimal runs. A lexer then reads assignments as name-literal pairs, follows constants
to where they are used, and scores each literal by the names that it ends up in.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.rows import carried, restored, with_results

#: Kinds of finding; those that start at the same place are listed in this order.
KINDS = ("assign", "access", "hex", "literal")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
REDACTED = "[secret]"
RESULTS = "findings array<struct<kind:string,start:int,end:int>>, redacted string"

_NAMES = ("password", "passwd", "secret", "token", "api_?key")
_EITHER_CASE = "|".join(re.sub("[a-z]", lambda c: f"[{c[0].upper()}{c[0]}]", name) for name in _NAMES)
_ASSIGN = re.compile(rf"""(?:{_EITHER_CASE})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")

# Tests on whole batches that decide which texts are worth a closer look.
_MAY_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_MAY_HEX = f"[0-9a-f]{{{MIN_HEX}}}"
_MAY_NAME = r"""(?i)(pass|pwd|secret|token|key|cred|auth)[\w.$-]*["'\]]{0,2}\s*(:|=)"""

_TERM = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[A-Za-z_$][\w.$]*|[\w+/=.~!@#%^*-]+)"""
_PAIR = re.compile(rf"""(?P<quote>["']?)(?P<name>[A-Za-z_$][\w.$-]{{0,80}})(?P=quote)\]?[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*(?P<value>{_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)""")
_TERMS = re.compile(_TERM)
_SENSITIVE = re.compile(r"(?i)(?:^|[_.$-]|(?<=[a-z])(?=[A-Z]))(password|passwd|passphrase|pwd|secret|token|credentials?|api_?key|access_?key|private_?key|auth_?key)s?(?:$|[_.$-]|(?<=[a-z])(?=[A-Z]))")
_PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|<.*>|\$?\{.*\}|%.*%|changeme|example.*|your.*|none|null|true|false|todo)$")

#: Characters that an outline keeps at both ends, more than any placeholder's fixed part; counts
#: stop where they would no longer fit a double.
_EDGE, _MOST = 16, 2**1000


def base_findings(text: str) -> list[tuple[str, int, int]]:
    """Matches of the three fixed patterns, as (kind, start, end)."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text) if len(m[0]) >= MIN_HEX]


def literal_strength(value: str, counts: dict[str, int] | None = None) -> float:
    """Bits of a literal by its own letter frequencies; placeholders and plain words have none.

    ``counts`` gives the frequencies where ``value`` is only an ``outline``.
    """
    if _PLACEHOLDER.match(value) or re.fullmatch(r"[A-Za-z][a-z]*", value) or re.search(r"\s", value):
        return 0.0
    counts = (Counter(value) if counts is None else counts).values()
    length = sum(counts)
    return -sum(c * math.log2(c / length) for c in counts)


def outline(value: str) -> str:
    """A short text that is a placeholder, a plain word or spaced exactly if ``value`` is."""
    if len(value) <= 2 * _EDGE:
        return value
    return value[:_EDGE] + "".join(sorted(set(value[_EDGE:-_EDGE]))) + value[-_EDGE:]


@dataclass
class Constant:
    """A named value: its outline and letter counts, its own literals, and the constants it uses."""

    value: str = ""
    counts: dict[str, int] = field(default_factory=dict)
    places: list[tuple[int, int]] = field(default_factory=list)
    uses: list[Constant] = field(default_factory=list)
    reported: bool = False

    def add(self, value: str, counts: dict[str, int]) -> None:
        self.value += value
        for letter, count in counts.items():
            self.counts[letter] = min(self.counts.get(letter, 0) + count, _MOST)


def literal_findings(text: str, min_bits: float = 20.0) -> list[tuple[str, int, int]]:
    """Literals that reach a sensitive name, directly or through named constants.

    ``a = "..."; b = "..."; password = a + b`` reports both literals. Each constant is
    walked once, however many others are built from it.
    """
    constants: dict[str, Constant] = {}
    found = set()
    for pair in _PAIR.finditer(text):
        new = Constant()
        at = pair.start("value")
        for term in _TERMS.finditer(pair["value"]):
            word = term[0]
            if word[0] in "\"'":
                new.add(word[1:-1], Counter(word[1:-1]))
                new.places.append((at + term.start() + 1, at + term.end() - 1))
            elif word in constants:
                new.add(constants[word].value, constants[word].counts)
                new.uses.append(constants[word])
            elif any(c.isdigit() for c in word):
                new.add(word, Counter(word))
                new.places.append((at + term.start(), at + term.end()))
        if not new.places and not new.uses:
            continue
        new.value = outline(new.value)
        constants[pair["name"]] = new
        if _SENSITIVE.search(pair["name"]) and literal_strength(new.value, new.counts) >= min_bits:
            reached = [new]
            while reached:
                constant = reached.pop()
                if not constant.reported:
                    constant.reported = True
                    found.update(constant.places)
                    reached += constant.uses
    return [("literal", a, b) for a, b in found if b > a]


def redact(text: str, findings: list[tuple[str, int, int]]) -> str:
    """Replace every finding by a placeholder; overlapping ones count as one."""
    out, done = [], 0
    for _, start, end in sorted(findings, key=lambda f: f[1]):
        if start >= done:
            out += [text[done:start], REDACTED]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``findings`` and ``redacted`` to every row.

    ``findings`` lists (kind, start, end) in code points, end exclusive, by start and then
    in the order of ``KINDS``. ``redacted`` is the text with each finding replaced by a
    placeholder, and the text itself where nothing was found. A null text has no findings
    and stays null. Input columns are kept.
    """
    def run(batches):
        for batch in batches:
            texts = batch["text"].fill_null("")
            fixed = pc.or_(pc.or_(pc.match_substring_regex(texts, _MAY_ASSIGN), pc.match_substring_regex(texts, _MAY_HEX)),
                           pc.match_substring(texts, "AKIA"))
            named = pc.match_substring_regex(texts, _MAY_NAME)
            findings, redacted = [[]] * len(texts), {}
            for i in np.flatnonzero(np.asarray(pc.or_(fixed, named))):
                text = texts[i].as_py()
                found = base_findings(text) if fixed[i].as_py() else []
                found += literal_findings(text) if named[i].as_py() else []
                findings[i] = sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
                redacted[i] = redact(text, found)
            kept = pa.array([redacted[i] for i in sorted(redacted)], pa.string())
            changed = np.zeros(len(texts), bool)
            changed[list(redacted)] = True
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"],
                 pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in f] for f in findings],
                          pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                 pc.replace_with_mask(batch["text"], pa.array(changed), kept)],
                names=["row", "text", "findings", "redacted"])

    rows = carried(docs, text_col)
    result = rows.mapInArrow(run, with_results(rows.schema, f"text string, {RESULTS}"))
    return restored(result, docs, text_col, ["findings", "redacted"], text="text")
