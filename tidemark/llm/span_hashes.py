"""Fingerprints from prefix polynomial hashes.

The prefix array of a text holds the hash of each of its beginnings, modulo a prime. The
hash of any span follows from two entries, so spans compare in constant time and the
longest common extension of two places is found by binary search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.keyed_groups import layout

PRIME = np.uint64(2**31 - 1)
BASES = (1_103_515_245, 69_069_069)
SPAN, SKETCH = 16, 64
#: Span sizes; the smaller ones are for short texts.
SIZES = (1, 2, 4, 8, SPAN)
_INVERSES = tuple(pow(b, -1, int(PRIME)) for b in BASES)
RESULTS = ("id {id}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, same_start bigint")


class _Powers:
    """Powers of the bases and their inverses modulo the prime, grown on demand."""

    tables = [np.ones(1, np.uint64) for _ in range(4)]

    @classmethod
    def of(cls, which: int, count: int) -> np.ndarray:
        table = cls.tables[which]
        while len(table) < count:
            step = np.uint64(pow((BASES + _INVERSES)[which], len(table), int(PRIME)))
            table = np.concatenate([table, table * step % PRIME])
        cls.tables[which] = table
        return table[:count]


class PrefixHashes:
    """Prefix arrays of a text's code points, one for each of two bases."""

    def __init__(self, codes: np.ndarray):
        self.length = len(codes)
        self.prefix = []
        for k in range(len(BASES)):
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum((codes + np.uint64(1)) * _Powers.of(k, self.length) % PRIME, out=sums[1:])
            self.prefix.append(sums % PRIME)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Hash of the code points from ``start`` to before ``end``, wherever they stand."""
        return tuple((int(p[end]) + int(PRIME) - int(p[start])) * int(_Powers.of(k + 2, start + 1)[start]) % int(PRIME)
                     for k, p in enumerate(self.prefix))

    def spans(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` code points, by the first base."""
        p = self.prefix[0]
        return (p[size:] + PRIME - p[:-size]) % PRIME * _Powers.of(2, len(p) - size) % PRIME

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from two places on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sketch(self, size: int) -> np.ndarray:
        """The smallest distinct hashes of the spans of ``size`` code points, scattered; up to ``SKETCH``."""
        hashes = self.spans(size) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        count = 2 * SKETCH
        while len(hashes) > count:
            least = np.unique(np.partition(hashes, count)[:count])
            if len(least) >= SKETCH:
                return least[:SKETCH]
            count *= 4
        return np.unique(hashes)[:SKETCH]

    def fingerprint(self) -> str:
        """Length, whole-text hash and sketches in hexadecimal; equal texts have equal ones.

        There is a sketch for each span size from the text's own up to ``SPAN``, as far as
        the text is long enough, so that it also compares with longer texts.
        """
        whole = "".join(f"{h:08x}" for h in self.span(0, self.length))
        sizes = [s for s in SIZES if span_size(self.length) <= s <= self.length]
        return f"{self.length:x}-{whole}-{'.'.join(self.sketch(s).astype('>u4').tobytes().hex() for s in sizes)}"


def span_size(length: int) -> int:
    """Code points in the spans by which a text compares: at most a quarter of a short text."""
    return max(s for s in SIZES if s == 1 or 4 * s <= length)


def likeness(a: str, b: str) -> float:
    """Share of spans that two fingerprinted texts have in common, 0 to 1, as their sketches tell.

    The longer text sets the size of the spans for both.
    """
    if a == b:
        return 1.0
    lengths = [int(s.partition("-")[0], 16) for s in (a, b)]
    size, hashes = span_size(max(lengths)), []
    for text, length in zip((a, b), lengths):
        sketches = text.rpartition("-")[2].split(".")
        place = SIZES.index(size) - SIZES.index(span_size(length))
        s = sketches[place] if place < len(sketches) else ""
        hashes.append({s[i:i + 8] for i in range(0, len(s), 8)})
    own, other = hashes
    least = sorted(own | other)[:SKETCH]
    shared = sum(h in own and h in other for h in least) / max(len(least), 1)
    return 2 * shared / (1 + shared)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def compare_with_edited(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Fingerprint each text and an edited copy that ends as the next text begins.

    Texts are taken in descending order of the integer ``id_col`` (equal ids: by text, also
    descending; null ids last), and the first follows the last. The edited copy replaces
    the last half of the code points, rounded down, by as many from the start of the next
    text, or all of it. Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited and
    the next text) and ``same_start`` (code points before the first difference from the
    edited copy). A null text is empty; a single row follows itself.

    Rows are dealt by ranges of ids that hold about equally many; each range also gets the
    first text of the next, so texts are shuffled once.
    """
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2**63)).alias("place"))
    ranges = layout(rows, "text").chunks
    cuts = np.unique(rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)) if ranges > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, place.to_numpy(float)))

    heads = rows.select("place").withColumn("part", range_of("place")).groupBy("part").agg(F.max("place").alias("place")).orderBy("part").collect()
    before = {h.place: heads[i - 1].part for i, h in enumerate(heads)}
    guests = (rows.where(F.col("place").isin(list(before))).groupBy("place").agg(F.max("text").alias("text"))
              .join(rows.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "place bigint, part int"), "place"))
    dealt = (rows.withColumn("part", range_of("place")).withColumn("guest", F.lit(False))
             .unionByName(guests.withColumn("guest", F.lit(True)), allowMissingColumns=True))

    def compare(table: pa.Table) -> pa.Table:
        places, guest, texts = (table[c].to_pylist() for c in ("place", "guest", "text"))
        order = sorted((i for i, g in enumerate(guest) if not g), key=lambda i: (places[i], texts[i]), reverse=True)
        out = {c: [] for c in ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start")}
        codes = code_points(texts[order[0]])
        own = PrefixHashes(codes)
        mark = own.fingerprint()
        for i in [*order[1:], guest.index(True)]:
            following = code_points(texts[i])
            half = len(codes) // 2
            changed = np.concatenate([codes[:len(codes) - half], following[:half]])
            edited, after = PrefixHashes(changed), PrefixHashes(following)
            edited_mark, next_mark = edited.fingerprint(), after.fingerprint()
            for column, value in zip(out.values(), (
                    len(codes), hashlib.sha256(changed.astype("<u4").tobytes().decode("utf-32-le").encode()).hexdigest(), mark, edited_mark,
                    likeness(mark, edited_mark), likeness(mark, next_mark), own.common_extension(0, edited, 0))):
                column.append(value)
            codes, own, mark = following, after, next_mark
        return pa.table({"id": table["id"].take(pa.array(order, pa.int64())), **out})

    return dealt.groupBy("part").applyInArrow(compare, RESULTS.format(id=kind)).withColumnRenamed("id", id_col)
