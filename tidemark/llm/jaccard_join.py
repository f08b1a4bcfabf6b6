"""Exact similarity join on word-shingle sets, by rare-first prefix filtering.

All sets are ordered alike, shingles of few texts first. Two sets of Jaccard similarity t
then share a shingle among the first few of each, so only sets that meet in such a prefix
shingle are compared. Shingles that no other text has head most prefixes and need no
comparison at all. Pairs that meet must also pass three filters before their sets are
intersected: on their lengths, on the places where they meet, and on what follows there,
counted by class of shingle.

Texts with the same set are one node from the start. Groups of near copies are joined in
two rounds, which keeps them from listing all their pairs: first every node meets one leader
of each prefix shingle, then only nodes that are still apart meet each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import keyed_groups as kg
from tidemark.llm.components import connected_components
from tidemark.llm.rows import written
from tidemark.llm.words import mix, sequence_hashes, split_words

SETS = "id {id}, chunk long, size long, node binary, tokens binary, live binary"
POSTINGS = "token long, node binary, size long, place long, rest binary"
PAIRS = "a binary, b binary"
#: Classes of shingles that the filter on what follows counts.
CLASSES = 16
#: Nodes of one prefix shingle that meet in one task; longer lists meet block by block.
BLOCK_NODES = 2048
COMPARED_AT_ONCE = 512


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """Hashes of the distinct shingles of every text, sorted.

    A text of fewer words has one shingle, all of them; a text without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    keys = sequence_hashes(hashes, shingle)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= shingle:
            out.append(np.unique(keys[low:high - shingle + 1]))
        else:
            out.append(sequence_hashes(hashes[low:high], high - low) if high > low else keys[:0])
    return out


def set_name(tokens: np.ndarray) -> bytes:
    """128 bits that name a set of hashes."""
    with np.errstate(over="ignore"):
        return mix(tokens).sum(dtype=np.uint64).tobytes() + mix(tokens ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64).tobytes()


def least_overlap(a, b, percent: int):
    """Shingles that sets of sizes ``a`` and ``b`` must share to be similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def may_match(a: dict, b: dict, percent: int) -> np.ndarray:
    """Which pairs that first meet at these places can still be similar enough.

    ``size`` and ``place`` (of the shared shingle) are whole numbers, ``rest`` counts the
    shingles after it by class. Nothing before the place is shared, and sets whose class
    counts differ by d have d shingles or more that are not shared.
    """
    need = least_overlap(a["size"], b["size"], percent)
    unshared = a["size"] + b["size"] - 2 * need - a["place"] - b["place"]
    after_a, after_b = a["size"] - a["place"] - 1, b["size"] - b["place"] - 1
    fits = (100 * np.minimum(a["size"], b["size"]) >= percent * np.maximum(a["size"], b["size"])) \
        & (1 + np.minimum(after_a, after_b) >= need)
    at = np.flatnonzero(fits)
    fits[at] = np.abs(a["rest"][at] - b["rest"][at]).sum(axis=1) <= unshared[at]
    return fits


def _columns(table: pa.Table | pa.RecordBatch, prefix: str = "") -> dict:
    rest = b"".join(table[prefix + "rest"].to_pylist())
    return {"size": np.asarray(table[prefix + "size"]), "place": np.asarray(table[prefix + "place"]),
            "rest": np.frombuffer(rest, np.uint16).reshape(-1, CLASSES).astype(np.int32)}


def _ordered_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """One row per text with its set's size and name.

    One text of each set per chunk also holds the set, rare shingles first, and the places
    in its prefix that another text shares (``live``), if there are any.
    """
    size = kg.layout(docs, "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (docs.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(size.chunks)))
              .repartition(partitions, "chunk"))

    def requests(table: pa.Table) -> pa.Table:
        sets = {set_name(s): s for s in shingle_sets(table["text"], shingle) if len(s)}
        if not sets:
            return kg.no_requests()
        keys, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        return kg.packed(table["chunk"][0].as_py(), keys, counts.astype(np.uint32), size.buckets, np.uint32)

    def ordered(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(table["text"], shingle)
        shared = kg.totals_of(np.concatenate(sets or [np.zeros(0, np.uint64)]), answers, size.buckets)
        cuts = np.cumsum([0] + [len(s) for s in sets])
        names, tokens, live, seen = [], [], [], set()
        for s, low, high in zip(sets, cuts[:-1], cuts[1:]):
            name = set_name(s) if len(s) else None
            names.append(name)
            tokens.append(None)
            live.append(None)
            if name is None or name in seen:
                continue
            seen.add(name)
            texts = shared[low:high]
            prefix = len(s) - -(-percent * len(s) // 100) + 1
            if np.count_nonzero(texts == 0) < prefix:
                order = np.lexsort((s, texts))
                tokens[-1] = s[order].tobytes()
                live[-1] = np.flatnonzero(texts[order[:prefix]]).astype(np.int32).tobytes()
        return pa.table({"id": table["id"], "chunk": table["chunk"], "size": pa.array(np.diff(cuts), pa.int64()),
                         "node": pa.array(names, pa.binary()), "tokens": pa.array(tokens, pa.binary()), "live": pa.array(live, pa.binary())})

    answers = kg.with_totals(chunks.groupBy("chunk").applyInArrow(requests, kg.REQUEST), 2)
    result = (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
              .applyInArrow(ordered, SETS.format(id=docs.schema["id"].dataType.simpleString())))
    return written(result, "shingle-sets")


def _postings(sets: DataFrame) -> DataFrame:
    """A row per node and shared prefix shingle."""
    def spread(batches):
        for batch in batches:
            for node, tokens, live in zip(*(batch[c].to_pylist() for c in ("node", "tokens", "live"))):
                tokens, live = np.frombuffer(tokens, np.uint64), np.frombuffer(live, np.int32)
                kinds = (tokens >> np.uint64(60)).astype(np.int64)
                passed = np.cumsum(kinds[:live[-1] + 1, None] == np.arange(CLASSES), axis=0)[live]
                rest = np.minimum(np.bincount(kinds, minlength=CLASSES) - passed, 65535).astype(np.uint16)
                yield pa.RecordBatch.from_pydict({
                    "token": tokens[live].view(np.int64), "node": pa.array([node] * len(live), pa.binary()),
                    "size": np.full(len(live), len(tokens)), "place": live.astype(np.int64), "rest": pa.array([r.tobytes() for r in rest], pa.binary())})

    return sets.where("tokens is not null").select("node", "tokens", "live").mapInArrow(spread, POSTINGS).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes that are similar enough, by intersecting their sets."""
    full = sets.where("tokens is not null")
    owner = full.groupBy("node").agg(F.min("chunk").alias("owner"))
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # The owner is the least chunk, so this keeps one row per node and stays grouped by node.
    held = (full.join(owner.join(ends, "node", "left_semi"), "node").where("chunk <= owner").select("node", "tokens"))

    def check(batches):
        for batch in batches:
            same = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                common = len(x) // 8 + len(y) // 8 - len(np.unique(np.frombuffer(x + y, np.uint64)))
                same.append(common >= least_overlap(len(x) // 8, len(y) // 8, percent))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return (pairs.join(held.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a")
            .join(held.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b").mapInArrow(check, PAIRS))


def _pairs(frame: DataFrame, a: str, b: str) -> DataFrame:
    return frame.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _with_leaders(postings: DataFrame, percent: int) -> DataFrame:
    """Every node with the leader of each of its lists, where the filters allow it.

    The leader has the fewest shingles that are rarer than the shared one. In a group of
    edited copies that is their common original, which is closest to all of them.
    """
    leaders = (postings.groupBy("token").agg(F.min(F.struct("place", "size", "node", "rest")).alias("l"), F.count("*").alias("n"))
               .where("n > 1").select("token", *[F.col(f"l.{c}").alias(f"l_{c}") for c in ("place", "size", "node", "rest")]))

    def filtered(batches):
        for batch in batches:
            fits = may_match(_columns(batch), _columns(batch, "l_"), percent)
            yield batch.select(["node", "l_node"]).filter(pa.array(fits))

    met = postings.join(leaders, "token").where("node <> l_node").mapInArrow(filtered, "node binary, l_node binary")
    return _pairs(met, "node", "l_node")


def _still_apart(postings: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that meet in a prefix shingle and are not connected yet."""
    rows = postings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_lists = (rows.groupBy("token").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
                  .where("low <> high").select("token", F.ceil(F.col("n") / BLOCK_NODES).alias("blocks")))
    rows = (rows.join(open_lists, "token").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("list", F.xxhash64("token", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("first", F.col("block") <= F.col("other")).withColumn("last", F.col("block") >= F.col("other")))
    partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("list")
        lists = np.asarray(table["list"])
        root = np.asarray(table["root"].combine_chunks().dictionary_encode().indices)
        first, last, all_rows = np.asarray(table["first"]), np.asarray(table["last"]), _columns(table)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(lists)) + 1, [len(lists)]])
        left, right = [], []
        for low, high in zip(cuts[:-1], cuts[1:]):
            here = np.arange(low, high)
            ones, others = here[first[low:high]], here[last[low:high]]
            for i in range(0, len(ones), COMPARED_AT_ONCE):
                for j in range(0, len(others), COMPARED_AT_ONCE):
                    a, b = ones[i:i + COMPARED_AT_ONCE], others[j:j + COMPARED_AT_ONCE]
                    x, y = np.nonzero(root[a, None] != root[b])
                    x, y = a[x], b[y]
                    fits = may_match({k: v[x] for k, v in all_rows.items()}, {k: v[y] for k, v in all_rows.items()}, percent)
                    left.append(x[fits])
                    right.append(y[fits])
        nodes = table["node"].combine_chunks()
        return pa.table({"a": nodes.take(pa.array(np.concatenate(left))), "b": nodes.take(pa.array(np.concatenate(right)))})

    groups = F.pmod("list", F.lit(16 * partitions)).alias("part")
    return _pairs(rows.groupBy(groups).applyInArrow(meet, PAIRS), "a", "b")


def similar_text_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 5,
                        percent: int = 80) -> DataFrame:
    """Group texts linked by steps of Jaccard similarity of ``percent`` or more between shingle sets.

    Returns a row per input row: ``id_col``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id reachable, the row's own included. A-Z are lower-cased.
    A text of fewer than ``shingle`` words is one shingle. Null texts and texts without words
    have an empty set and are linked with nothing. Null ids are passed over for
    ``component_id``, which is null only where a group has no other. Texts of any length are
    taken whole, and copies count once, whatever their number. Shingles are compared by 64-bit
    hashes within a pair of texts, whole sets by 128 bits.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = _ordered_sets(texts, shingle, percent)
    postings = written(_postings(sets), "shared-shingles")
    met = written(_with_leaders(postings, percent), "leader-pairs")
    links = written(_similar(met, sets, percent), "leader-links")
    roots = connected_components(links).withColumnRenamed("root", "r").select("node", F.col("r").alias("root"))
    apart = written(_still_apart(postings, roots, percent).join(met, ["a", "b"], "left_anti"), "open-pairs")
    links = links.union(_similar(apart, sets, percent))
    least = sets.where("size > 0").groupBy("node").agg(F.min("id").alias("id"))
    groups = least.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    labels = groups.join(groups.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("node", "component_id")
    return (sets.select("id", "size", "node").join(labels, "node", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
