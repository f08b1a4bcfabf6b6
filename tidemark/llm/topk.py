"""Exact top-k inner-product search with two cover trees.

Queries and candidates are packed into blocks. For each pair of blocks, a tree over the
queries is searched together with a tree over the candidates: a pair of nodes is skipped
when the largest inner product that their centres and covering radii allow is below the
worst k-th score among the node's queries. Vectors too large for exact products in double
precision are compared on their own, in whole numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK, QUERY_BLOCK, LEAF = 8192, 1024, 64
#: Larger components could make a score inexact in double precision.
MAX_COMPONENT = 2**21
NO_SCORE = -(2.0**62)
#: Large components are held divided by this, so that none overflows.
SHRINK = 2.0**64
FOUND = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Node:
    """Vectors ``rows`` of a block, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    norm: float
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree whose covering radius at least halves from each node to its children.

    New centres are the vectors farthest from all centres so far. A set that needs more
    than one centre for every eight vectors has no structure at that scale and stays a leaf.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    node = Node(rows, centre, float(np.linalg.norm(centre)), float(away.max()))
    if len(rows) <= LEAF or not node.radius:
        return node
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    for k in range(max(len(rows) // 8, 2)):
        far = int(away.argmax() if k == 0 else nearest.argmax())
        gap = np.linalg.norm(own - own[far], axis=1)
        owner[gap < nearest] = k
        nearest = np.minimum(nearest, gap)
        if nearest.max() <= node.radius / 2:
            break
    parts = [rows[owner == k] for k in np.unique(owner)]
    if len(parts) > 1 and nearest.max() <= node.radius / 2:
        node.children = [cover_tree(vectors, part) for part in parts]
    elif len(rows) > 4 * LEAF:
        node.children = [cover_tree(vectors, part) for part in np.array_split(rows[np.lexsort((nearest, owner))], 4)]
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, query_tree: Node, tree: Node,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best ``k`` vectors, best first; ties go to smaller ids.

    A vector with the query's own id is left out; free places hold ``NO_SCORE``.
    """
    best = np.full((len(queries), k), NO_SCORE)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, c: Node) -> float:
        return float(q.centre @ c.centre) + q.norm * c.radius + c.norm * q.radius + q.radius * c.radius

    stack = [(query_tree, tree, bound(query_tree, tree))]
    while stack:
        q, c, most = stack.pop()
        if most + 0.5 < best[q.rows, -1].min():
            continue
        if not q.children and not c.children:
            scores = np.rint(queries[q.rows] @ vectors[c.rows].T)
            scores[query_ids[q.rows][:, None] == ids[c.rows][None]] = NO_SCORE
            scores = np.concatenate([best[q.rows], scores], axis=1)
            named = np.concatenate([names[q.rows], np.broadcast_to(ids[c.rows], (len(q.rows), len(c.rows)))], axis=1)
            named = np.where(scores == NO_SCORE, np.iinfo(np.int64).max, named)
            order = np.lexsort((named, -scores), axis=1)[:, :k]
            best[q.rows], names[q.rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(named, order, 1)
            continue
        split_query = q.children and (not c.children or q.radius > c.radius)
        pairs = [(n, c) for n in q.children] if split_query else [(q, n) for n in c.children]
        stack += sorted(((a, b, bound(a, b)) for a, b in pairs), key=lambda p: p[2])
    return best, names


def exact_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's best ``k`` vectors, for components of any size.

    Components are whole numbers divided by ``SHRINK``. Scores in double precision and their
    largest errors tell which vectors can be among the best; those are scored exactly.
    """
    def whole(vector: np.ndarray) -> list[int]:
        return [n * int(SHRINK) // d for n, d in map(float.as_integer_ratio, vector.tolist())]

    known: dict[int, list[int]] = {}
    error = np.abs(vectors).sum(axis=1) * (vectors.shape[1] + 8) * 2.0**-52
    found = []
    for query, own in zip(queries, query_ids.tolist()):
        others = np.flatnonzero(ids != own)
        if not len(others):
            continue
        rough = vectors[others] @ np.ldexp(query, -np.frexp(np.abs(query).max())[1])
        least = np.sort(rough - error[others])[-min(k, len(others))]
        numbers, scored = whole(query), []
        for i in others[rough + error[others] >= least].tolist():
            if i not in known:
                known[i] = whole(vectors[i])
            scored.append((-sum(map(mul, numbers, known[i])), int(ids[i])))
        found += [(own, name, -score) for score, name in sorted(scored)[:k]]
    return found


def usable(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``vector`` and whether it is ``large``, of rows with an id and only finite components."""
    parts = F.col(vector_col).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(id_col).cast("bigint").alias("id"), parts.alias("vector"), F.exists(parts, lambda x: F.abs(x * scale) >= MAX_COMPONENT).alias("large")))


def quantised(rows: DataFrame, scale: int) -> DataFrame:
    """Vectors that are not large, with each component as floor(scale * x)."""
    return rows.where(~F.col("large")).select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def shrunk(rows: DataFrame, scale: int) -> DataFrame:
    """Vectors of any size with each component as floor(scale * x) / ``SHRINK``; from 2^53 on, doubles are whole."""
    part = lambda x: F.when(F.abs(x * scale) < 2.0**53, F.floor(x * scale).cast("double") / SHRINK).otherwise(x / SHRINK * scale)
    return rows.select("id", F.transform("vector", part).alias("vector"))


def _packed(rows: DataFrame, size: int, count: int, prefix: str) -> DataFrame:
    """One row per block and vector length: its ids and its vectors as bytes."""
    def pack(table: pa.Table) -> pa.Table:
        values = np.asarray(table["vector"].combine_chunks().flatten(), np.float64)
        return pa.table({f"{prefix}_block": [table["block"][0].as_py()], f"{prefix}_size": [table["size"][0].as_py()],
                         f"{prefix}_ids": pa.array([np.asarray(table["id"]).tobytes()], pa.binary()), f"{prefix}_vectors": pa.array([values.tobytes()], pa.binary())})

    blocks = -(-count // size) or 1
    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("size", F.size("vector").cast("bigint")).where("size > 0")
            .groupBy("block", "size").applyInArrow(pack, f"{prefix}_block bigint, {prefix}_size bigint, {prefix}_ids binary, {prefix}_vectors binary"))


def _pairs(index: DataFrame, count: int, asked: DataFrame, asked_count: int) -> DataFrame:
    """Every block of queries with every block of candidates of the same vector length."""
    candidates = _packed(index, CANDIDATE_BLOCK, count, "index")
    blocks = -(-count // CANDIDATE_BLOCK) or 1
    asked = (_packed(asked, QUERY_BLOCK, asked_count, "query").withColumn("index_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))))
    return asked.join(candidates.withColumnRenamed("index_size", "query_size"), ["index_block", "query_size"])


def sortable(number: int) -> bytes:
    """Bytes that sort as whole numbers of one sign do."""
    size = (abs(number).bit_length() + 7) // 8
    digits = size.to_bytes(4, "big") + abs(number).to_bytes(size, "big")
    return digits if number >= 0 else bytes(255 - b for b in digits)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    Components count as floor(``scale`` * x). Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and rows with the query's own id
    are no candidates. Vectors that are null or empty, have no id, or hold a null or
    non-finite component take no part, and only vectors of one length compare. Repeated
    rows are candidates of their own. A score beyond 64 bits counts for the rank but is
    returned as null.
    """
    rows, wanted = usable(vectors, id_col, vector_col, scale), usable(queries, id_col, vector_col, scale)
    index, asked = quantised(rows, scale), quantised(wanted, scale).distinct()
    count, large = rows.agg(F.count_if(~F.col("large")), F.count_if("large")).first()
    pairs = _pairs(index, count, asked, asked.count())

    def run(batches):
        last, tree = None, None
        for batch in batches:
            for row in batch.to_pylist():
                size, name = row["query_size"], (row["index_block"], row["query_size"])
                ids, own = np.frombuffer(row["index_ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                data, ask = (np.frombuffer(row[c], np.float64).reshape(-1, size) for c in ("index_vectors", "query_vectors"))
                if name != last:
                    last, tree = name, cover_tree(data)
                scores, names = search(ask, own, data, ids, cover_tree(ask), tree, k)
                found = scores != NO_SCORE
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(own, found.sum(axis=1)), "vec_id": names[found], "score": scores[found].astype(np.int64)})

    def run_exact(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = np.frombuffer(row["index_ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                data, ask = (np.frombuffer(row[c], np.float64).reshape(-1, row["query_size"]) for c in ("index_vectors", "query_vectors"))
                found = exact_search(ask, own, data, ids, k)
                beyond = [(s >= 2**63) - (s < -2**63) for _, _, s in found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array([q for q, _, _ in found], pa.int64()), "vec_id": pa.array([v for _, v, _ in found], pa.int64()),
                    "score": pa.array([None if b else s for (_, _, s), b in zip(found, beyond)], pa.int64()), "beyond": pa.array(beyond, pa.int32()),
                    "digits": pa.array([sortable(s) if b else None for (_, _, s), b in zip(found, beyond)], pa.binary())})

    found, order = pairs.mapInArrow(run, FOUND), [F.desc("score"), "vec_id"]
    large_asked = wanted.where("large").distinct().count()
    if large or large_asked:
        found = found.withColumns({"beyond": F.lit(0), "digits": F.lit(None).cast("binary")})
        order = [F.desc("beyond"), F.desc("score"), F.desc("digits"), "vec_id"]
        every = shrunk(wanted, scale).distinct()
        for some, size, asking, n in ((rows.where("large"), large, every, every.count() if large else 0),
                                      (rows.where(~F.col("large")), count, shrunk(wanted.where("large"), scale).distinct(), large_asked)):
            if size and n:
                found = found.unionByName(_pairs(shrunk(some, scale), size, asking, n).mapInArrow(run_exact, f"{FOUND}, beyond int, digits binary"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
