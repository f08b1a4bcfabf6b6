"""SimHash fingerprints and exact near-duplicate groups within a bit distance.

Fingerprints are compared tile by tile with exclusive-or and bit counts. A tile holds the
fingerprints with the same population counts in each of a few segments; two fingerprints
within distance r have segment counts that differ by r in total at most, so all other
tile pairs are skipped without losing a link.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, local_roots
from tidemark.llm.rows import carried, restored, with_results, written

HASH_SEED = 42
COMPARED_AT_ONCE = 1024
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Eight 8-bit counters in one word: the value for a byte has a 1 in the counter of each set bit.
_COUNTERS = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], np.uint64)


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of word shingles: a bit is set if it is set in over half the hashes.

    A-Z are lower-cased. A text of fewer words has one shingle, all of them; a text
    without words has fingerprint zero.
    """
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, HASH_SEED) for run in map(b" ".join, runs)], "<u8")
    counters = np.add.reduceat(_COUNTERS[hashes.view(np.uint8).reshape(-1, 8)], np.arange(0, len(hashes), 255), axis=0)
    counts = counters.astype("<u8").view(np.uint8).reshape(len(counters), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``simhash``, the fingerprint as a signed long, to every row."""
    def run(batches):
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(prints, pa.int64())], names=["row", "text", "simhash"])

    rows = carried(docs, text_col)
    result = rows.mapInArrow(run, with_results(rows.schema, "text string, simhash bigint"))
    return restored(result, docs, text_col, ["simhash"], text="text")


def segment_counts(prints: np.ndarray, segments: int) -> np.ndarray:
    """Population count of each of ``segments`` equal parts of every fingerprint."""
    width = 64 // segments
    keep = np.uint64(2**width - 1)
    return np.stack([np.bitwise_count((prints >> np.uint64(i * width)) & keep) for i in range(segments)], axis=1).astype(np.int64)


def later_neighbours(segments: int, distance: int) -> np.ndarray:
    """Steps from a tile to the tiles after it whose counts differ by ``distance`` or less in total."""
    steps = {(0,) * segments}
    for _ in range(distance):
        steps |= {s[:i] + (s[i] + d,) + s[i + 1:] for s, i, d in product(steps, range(segments), (-1, 1))}
    return np.array(sorted(s for s in steps if s > (0,) * segments), np.int64).reshape(-1, segments)


def tile_links(prints: np.ndarray, at_home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among a tile's own fingerprints and from them to its visitors, one per linked node at most.

    Compared in blocks; after each block its links are reduced to a forest, so a dense
    tile never lists its pairs.
    """
    order = np.argsort(~at_home, kind="stable")
    prints, home = prints[order], int(at_home.sum())
    root = np.arange(len(prints))
    for i in range(0, home, COMPARED_AT_ONCE):
        for j in range(i, len(prints), COMPARED_AT_ONCE):
            near = np.bitwise_count(prints[i:min(i + COMPARED_AT_ONCE, home), None] ^ prints[None, j:j + COMPARED_AT_ONCE]) <= distance
            a, b = np.nonzero(near)
            if len(a) > (near.shape[0] if i == j else 0):
                root = local_roots(len(prints), np.concatenate([a + i, np.arange(len(prints))]), np.concatenate([b + j, root]))
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``simhash``) within ``distance`` bits.

    The number of segments grows with the number of fingerprints, which keeps tiles small.
    """
    total = prints.count()
    segments = 4 if total < 1 << 22 else 8 if total < 1 << 32 else 16
    steps = later_neighbours(segments, distance)
    groups = total * (len(steps) + 1) // 20_000 + 1
    scale = (64 // segments + 2 * distance + 1) ** np.arange(segments, dtype=np.int64)

    def spread(batches):
        for batch in batches:
            own = np.asarray(batch["simhash"]).view(np.uint64)
            for low in range(0, len(own), 2000):
                part = own[low:low + 2000]
                counts = segment_counts(part, segments) + distance
                places = np.concatenate([counts[:, None, :], counts[:, None, :] + steps[None]], axis=1)
                tile = (places * scale).sum(axis=2).reshape(-1)
                home = np.zeros((len(part), len(steps) + 1), bool)
                home[:, 0] = True
                yield pa.RecordBatch.from_arrays([pa.array(tile), pa.array(np.repeat(part, len(steps) + 1).view(np.int64)), pa.array(home.reshape(-1))],
                                                 names=["tile", "simhash", "home"])

    def compare(table: pa.Table) -> pa.Table:
        tile, home = np.asarray(table["tile"]), np.asarray(table["home"])
        prints = np.asarray(table["simhash"]).view(np.uint64)
        order = np.argsort(tile, kind="stable")
        cuts = np.flatnonzero(np.diff(tile[order], prepend=-1, append=-1))
        found = [tile_links(prints[own], home[own], distance) for own in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:])) if home[own].any() and len(own) > 1]
        a, b = (np.concatenate([f[i] for f in found] or [prints[:0]]).view(np.int64) for i in (0, 1))
        return pa.table({"a": a, "b": b})

    return (prints.mapInArrow(spread, "tile long, simhash long, home boolean")
            .groupBy(F.pmod(F.xxhash64("tile"), F.lit(groups)).alias("part")).applyInArrow(compare, "a long, b long"))


def fingerprint_groups(rows: DataFrame, distance: int) -> DataFrame:
    """Give each distinct ``simhash`` of ``rows`` its group's smallest fingerprint as ``root``."""
    prints = rows.select("simhash").distinct()
    roots = connected_components(near_fingerprints(prints, distance))
    return prints.join(roots, prints.simhash == roots.node, "left").select("simhash", F.coalesce("root", "simhash").alias("root"))


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 3,
                          distance: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id reachable, the row's own included. Equal fingerprints are compared once, whatever
    their number. Null texts and texts without words share fingerprint zero and group like
    any other. Null ids are passed over for ``component_id``, which is null only where a
    group has no other. Every input row gives one row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = written(add_fingerprints(texts, "text", shingle).select("id", "simhash"), "simhash")
    least = rows.groupBy("simhash").agg(F.min("id").alias("id"))
    groups = fingerprint_groups(rows, distance).join(least, "simhash")
    components = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    labels = groups.join(components, "root").select("simhash", "component_id")
    return rows.join(labels, "simhash").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 3,
                           distance: int = 2) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id (null ids last).

    Of repeated rows with that id one stays. The columns are those of the input.
    """
    marked = carried(docs, text_col).select("row", "text", F.monotonically_increasing_id().alias("place"))
    rows = written(add_fingerprints(marked, "text", shingle), "near-duplicates")
    narrow = rows.select("place", "simhash", F.col("row").getField(id_col).alias("id"))
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "place")).alias("best")
    of_print = narrow.groupBy("simhash").agg(best)
    kept = (of_print.join(fingerprint_groups(rows, distance), "simhash").groupBy("root")
            .agg(F.min("best").alias("best")).select(F.col("best.place").alias("place")))
    dropped = narrow.select("place").join(kept, "place", "left_anti")
    return restored(rows.join(dropped, "place", "left_anti"), docs, text_col, [], text="text")
