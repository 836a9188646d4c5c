"""Nearest neighbours by beam search over robust-pruned directed graphs, one for each shard."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.session import checkpoint_dir

#: Distinct vectors in a shard on average. A search visits hardly more of a large shard than of a small one, so fewer
#: and larger shards save work, as long as a task can build one.
SHARD_ROWS = 16_000
#: Queries that one copy of a shard serves, and that walk together.
QUERY_BLOCK, TOGETHER = 8000, 1000
#: Edges of a node, width of the beam, and how much nearer a kept neighbour must be to replace another.
DEGREE, BEAM, ALPHA = 32, 80, 1.2
#: Nodes added to a graph at once.
BATCH = 400

INDEX = "shard int, vectors binary, edges binary, ids binary, ends binary"
FOUND = "query_id long, vec_id long, score double"


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` best points met and their distance, nearest first.

    Distance is minus the inner product. All queries walk together: each step
    opens the nearest point not yet opened of every beam and merges its
    neighbours in, until no beam has one left. Free places hold -1.
    """
    n = len(queries)
    rows = np.arange(n)
    nodes = np.full((n, width), -1, np.int32)
    far = np.full((n, width), np.inf)
    opened = np.ones((n, width), bool)
    nodes[:, 0], far[:, 0], opened[:, 0] = start, -(queries @ points[start]), False
    seen = np.zeros((n, len(points)), bool)
    seen[:, start] = True
    while len(rows := np.flatnonzero(~opened.all(1))):
        at = np.argmin(opened[rows], 1)
        opened[rows, at] = True
        near = edges[nodes[rows, at]]
        new = (near >= 0) & ~seen[rows[:, None], near]
        seen[rows[:, None], np.where(new, near, start)] = True
        added = np.where(new, -np.matmul(points[near], queries[rows, :, None])[..., 0], np.inf)
        all_far = np.hstack([far[rows], added])
        keep = np.argsort(all_far, 1, kind="stable")[:, :width]
        far[rows] = np.take_along_axis(all_far, keep, 1)
        nodes[rows] = np.take_along_axis(np.hstack([nodes[rows], np.where(new, near, -1)]), keep, 1)
        opened[rows] = np.take_along_axis(np.hstack([opened[rows], ~new]), keep, 1)
    return nodes, far


def robust_prune(points: np.ndarray, of: np.ndarray, near: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point in ``of`` out of its candidates ``near`` (-1: none).

    The nearest candidate is kept and removes every other that is ``alpha``
    times nearer to it than to the point itself; then the next is taken.
    """
    squares = np.einsum("ij,ij->i", points, points)
    vectors = points[near]
    far = squares[near] + squares[of][:, None] - 2 * np.matmul(vectors, points[of][:, :, None])[..., 0]
    far = np.where((near < 0) | (near == of[:, None]), np.inf, np.maximum(far, 0))
    order = np.argsort(far, 1, kind="stable")
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    vectors = points[near]
    apart = squares[near][:, :, None] + squares[near][:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    alive, kept, rows = np.isfinite(far), np.full((len(of), degree), -1, np.int32), np.arange(len(of))
    for k in range(degree):
        first = alive.argmax(1)
        some = alive[rows, first]
        if not some.any():
            break
        kept[some, k] = near[rows, first][some]
        alive &= ~(alpha ** 2 * apart[rows, first] <= far) | ~some[:, None]
        alive[rows, first] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, width: int = BEAM, alpha: float = ALPHA) -> np.ndarray:
    """Out-edges of every vector: n x ``degree``, -1 where there are fewer; the walk starts at row 0.

    A greedy search over the graph so far proposes each new node's neighbours,
    pruning keeps diverse ones, and the edges are added the other way too. Each
    vector gets one more number that makes all lengths equal, so that the
    nearest by distance is the one with the largest inner product.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])
    edges = np.full((len(points), degree), -1, np.int32)
    done = 1
    while done < len(points):
        new = np.arange(done, min(len(points), done + min(done, BATCH)), dtype=np.int32)
        near, _ = beam_search(points, edges, points[new], 0, width)
        edges[new] = robust_prune(points, new, near, degree, alpha)
        _link_back(points, edges, new, degree, alpha)
        done = int(new[-1]) + 1
    return edges


def _link_back(points, edges, new, degree, alpha) -> None:
    """Add the edges of new nodes the other way, pruning nodes that would get too many."""
    source, target = np.repeat(new, degree), edges[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    far = np.einsum("ij,ij->i", points[source] - points[target], points[source] - points[target])
    order = np.lexsort((far, target))
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    near = np.full((len(nodes), 2 * degree), -1, np.int32)
    near[:, :degree] = edges[nodes]
    kept = place < degree  # the nearest of the new ones
    near[np.repeat(np.arange(len(nodes)), count)[kept], degree + place[kept]] = source[kept]
    free = (near >= 0).sum(1) <= degree
    packed = np.take_along_axis(near, np.argsort(near < 0, 1, kind="stable"), 1)
    edges[nodes[free]] = packed[free, :degree]
    if (~free).any():
        edges[nodes[~free]] = robust_prune(points, nodes[~free], near[~free], degree, alpha)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return np.asarray(flat, np.float64).reshape(len(column), -1)


def _build_shard(table: pa.Table) -> pa.Table:
    table = table.take(pa.array(np.random.default_rng(0).permutation(len(table))))
    vectors, ids = _matrix(table["embedding"]), table["ids"].to_pylist()
    return pa.table({
        "shard": table["shard"][:1], "vectors": [vectors.tobytes()], "edges": [build_graph(vectors).tobytes()],
        "ids": [np.concatenate(ids).astype(np.int64).tobytes()],
        "ends": [np.cumsum([len(i) for i in ids]).astype(np.int64).tobytes()]})


@dataclass
class _Shard:
    vectors: np.ndarray
    edges: np.ndarray
    ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Shard:
        ends = np.frombuffer(row["ends"], np.int64)
        return cls(np.frombuffer(row["vectors"], np.float64).reshape(len(ends), -1),
                   np.frombuffer(row["edges"], np.int32).reshape(len(ends), -1),
                   np.frombuffer(row["ids"], np.int64), ends)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The k nearest of this shard for each query: query id, vector id and inner product."""
        nodes, _ = beam_search(self.vectors, self.edges, queries, 0, max(BEAM, k + 1))
        out = []
        for query_id, query, found in zip(query_ids, queries, nodes):
            found = found[found >= 0]
            score = (self.vectors[found] * query).sum(1)
            ids = [self.ids[self.ends[f - 1] if f else 0:self.ends[f]] for f in found]
            score, ids = np.repeat(score, [len(i) for i in ids]), np.concatenate(ids)
            score, ids = score[ids != query_id], ids[ids != query_id]
            best = np.lexsort((ids, -score))[:k]
            out.append((np.full(len(best), query_id), ids[best], score[best]))
        return tuple(np.concatenate(c) for c in zip(*out))


def _searcher(k: int):
    def search(table: pa.Table) -> pa.Table:
        row = table.select(["vectors", "edges", "ids", "ends", "query_ids", "queries"]).to_pylist()[0]
        query_ids = np.array(row["query_ids"], np.int64)
        queries, shard = np.array(row["queries"], np.float64), _Shard.of(row)
        found = [shard.nearest(query_ids[at:at + TOGETHER], queries[at:at + TOGETHER], k) for at in range(0, len(queries), TOGETHER)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return search


def usable_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, embedding) of the rows that can be compared, one for each id.

    Vectors that are NULL, empty, all zero or hold a NULL or non-finite number
    take no part, nor do rows without an id. Of an id's several vectors the
    smallest stands.
    """
    def broken(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col(vector_col)
    return (embeddings.where(F.col(id_col).isNotNull() & F.exists(vector, lambda x: x != 0)
                             & ~F.exists(vector, broken))
            .groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.min(vector).alias("embedding")))


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product that the search finds.

    ``is_query`` is a condition on ``vec_id``. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller id, and a query with fewer others
    gets them all. :func:`usable_vectors` says which rows take part; vectors are
    compared with those of their own length.

    Equal vectors are one node that carries its ``k`` + 1 smallest ids, which is
    all that a query can be given of them. Nodes are dealt by a hash into shards
    of about ``shard_rows``, each with a graph of its own, and every block of
    queries visits every shard; both blocks and shards have a bounded size.
    """
    checkpoint_dir(embeddings.sparkSession)
    vectors = usable_vectors(embeddings, id_col, vector_col).withColumn("code", F.xxhash64("embedding")).checkpoint()
    same = ["code", "embedding"]
    ranked = vectors.withColumn("copy", F.row_number().over(Window.partitionBy(*same).orderBy("vec_id")))
    nodes = (ranked.where(F.col("copy") <= k + 1).groupBy(*same)
             .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
             .withColumn("size", F.size("embedding")).checkpoint())

    counts = {r["size"]: r["n"] for r in nodes.groupBy("size").agg(F.count("*").alias("n")).collect()}
    first, shards, deal = 0, {}, F.lit(None).cast("int")
    for size, n in sorted(counts.items()):
        shards[size] = (first, math.ceil(n / shard_rows))
        own = (F.lit(first) + F.pmod("code", F.lit(shards[size][1]))).cast("int")
        deal = F.when(F.col("size") == size, own).otherwise(deal)
        first += shards[size][1]
    index = (nodes.select(deal.alias("shard"), "embedding", "ids").groupBy("shard")
             .applyInArrow(_build_shard, INDEX).checkpoint())

    queries = vectors.where(is_query)
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    visits = F.lit(None).cast("array<int>")
    for size, (start, n) in shards.items():
        visits = F.when(F.col("size") == size, F.sequence(F.lit(start), F.lit(start + n - 1))).otherwise(visits)
    packed = (queries.groupBy(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("q"))
              .select("block", F.col("q.vec_id").alias("query_ids"), F.col("q.embedding").alias("queries"),
                      F.explode(visits).alias("shard")))
    found = packed.join(index, "shard").groupBy("shard", "block").applyInArrow(_searcher(k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
