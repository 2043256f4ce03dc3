"""Nearest neighbours by vantage-point trees.

The vectors are dealt evenly into shards of bounded size, and each shard becomes one tree:
a node's vantage point splits its vectors into a near and a far half, and keeps the range of
distances in each. By the triangle inequality, a half can't hold anything nearer to a query
than the gap between the query's own distance and that range. A search skips a half when
``factor`` times this gap exceeds the worst neighbour found so far: factor 1 gives exact
results, larger factors skip more. Queries are dealt into blocks of bounded size, and Spark
brings every block together with every few trees, so neither passes through the driver. Each
tree answers a whole block at once.

Vectors that are null or zero, or hold null or non-finite components, take no part. Vectors
of different lengths are never compared. Repeated vectors tie, and ties go to smaller ids;
rows that repeat an id are neighbours like others, save to a query of that id. Fewer
candidates than asked for are all returned; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.common import read_table, saved

NEIGHBOURS = 10
#: On 51,282 clustered unit vectors of 64 components, 3 found 0.999 of the true neighbours, 5 0.995 and 8 0.88.
FACTOR = 3.0
SHARD_ROWS, LEAF_ROWS, QUERY_BLOCK = 8192, 64, 32768
#: Trees that meet a block of queries in one task, at most on average.
TASK_TREES = 16
TREE = "size int, shard bigint, ids binary, vectors binary, spans binary, ranges binary"


def is_comparable(vector: Column) -> Column:
    """True for a non-zero vector of finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of a and of b."""
    gap = a[:, None, :] - b[None, :, :]
    return np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the vectors, nodes (start, stop, near child, far child), and distance ranges of both halves.

    A node's first vector is its vantage point; a node without children is a leaf.
    """
    order = np.arange(len(vectors))
    spans, ranges, waiting = [[0, len(vectors), -1, -1]], [[0.0] * 4], [0]
    while waiting:
        node = waiting.pop()
        start, stop = spans[node][:2]
        if stop - start <= LEAF_ROWS:
            continue
        rest = order[start + 1:stop]
        far = distances(vectors[order[start]][None], vectors[rest])[0]
        by = np.argsort(far, kind="stable")
        order[start + 1:stop], far, half = rest[by], far[by], len(rest) // 2
        ranges[node] = [far[0], far[half - 1], far[half], far[-1]]
        for child, (a, b) in enumerate(((start + 1, start + 1 + half), (start + 1 + half, stop))):
            spans[node][2 + child] = len(spans)
            waiting.append(len(spans))
            spans.append([a, b, -1, -1])
            ranges.append([0.0] * 4)
    return order, np.array(spans, np.int32), np.array(ranges)


class Search:
    """The nearest neighbours of a block of queries in one tree."""

    def __init__(self, ids, vectors, spans, ranges, query_ids, queries, k: int, factor: float):
        self.ids, self.vectors, self.spans, self.ranges = ids, vectors, spans, ranges
        self.query_ids, self.queries, self.factor = query_ids, queries, factor
        self.far = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        everyone = np.arange(len(queries))
        self.home = np.full(len(queries), -1)  # the leaf that each query falls into is searched first
        self._descend(0, everyone)
        self._visit(0, everyone, np.zeros(len(queries)))

    def _offer(self, who: np.ndarray, far: np.ndarray, ids: np.ndarray) -> None:
        far = np.where(self.query_ids[who][:, None] == ids[None], np.inf, far)
        better = (far <= self.far[who, -1:]).any(axis=1)
        who, far = who[better], far[better]
        far = np.hstack([self.far[who], far])
        ids = np.hstack([self.found[who], np.broadcast_to(ids, (len(who), len(ids)))])
        best = np.lexsort((ids, far), axis=1)[:, :self.far.shape[1]]
        self.far[who], self.found[who] = np.take_along_axis(far, best, 1), np.take_along_axis(ids, best, 1)

    def _leaf(self, node: int, who: np.ndarray) -> None:
        start, stop = self.spans[node][:2]
        for i in range(0, len(who), 1024):
            part = who[i:i + 1024]
            self._offer(part, distances(self.queries[part], self.vectors[start:stop]), self.ids[start:stop])

    def _descend(self, node: int, who: np.ndarray) -> None:
        start, _, near, far = self.spans[node]
        if not len(who):
            return
        if near < 0:
            self.home[who] = node
            return self._leaf(node, who)
        gap = distances(self.queries[who], self.vectors[start:start + 1])[:, 0]
        inside = gap < self.ranges[node][2]
        self._descend(near, who[inside])
        self._descend(far, who[~inside])

    def _visit(self, node: int, who: np.ndarray, least: np.ndarray) -> None:
        """``least``: no vector of this node is nearer to the query than that."""
        open_ = least * self.factor <= self.far[who, -1]
        who, least = who[open_], least[open_]
        start, _, near, far = self.spans[node]
        if near < 0:
            return self._leaf(node, who[self.home[who] != node])
        if not len(who):
            return
        gap = distances(self.queries[who], self.vectors[start:start + 1])
        self._offer(who, gap, self.ids[start:start + 1])
        low, high, far_low, far_high = self.ranges[node]
        gap = gap[:, 0]
        self._visit(near, who, np.maximum(least, np.maximum(low - gap, gap - high)))
        self._visit(far, who, np.maximum(least, np.maximum(far_low - gap, gap - far_high)))


def vector_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def parts_of(rows: int, most: int) -> int:
    """How many parts of at most ``most`` rows, on average, hold all rows."""
    return max(1, -(-rows // most))


def build_trees(vectors: DataFrame) -> DataFrame:
    """One row per tree over all comparable rows of ``vectors`` (vec_id, embedding)."""
    usable = vectors.select("vec_id", "embedding").where(is_comparable(F.col("embedding")))
    shards = parts_of(usable.count(), SHARD_ROWS)

    def run(table: pa.Table) -> pa.Table:
        ids, rows = table.column("vec_id").to_numpy(), vector_rows(table.column("embedding"))
        order, spans, ranges = build_tree(rows)
        return pa.table({"size": pa.array([rows.shape[1]], pa.int32()), "shard": table.column("shard")[:1]} | {
            name: pa.array([x.tobytes()], pa.binary()) for name, x in (
                ("ids", ids[order]), ("vectors", rows[order]), ("spans", spans), ("ranges", ranges))})

    return (usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
            .groupBy(F.size("embedding"), "shard").applyInArrow(run, TREE))


def search_trees(trees: DataFrame, queries: DataFrame, k: int, factor: float) -> DataFrame:
    """(query_id, vec_id, score): up to k rows for each of ``queries`` (vec_id, embedding) and each few trees."""
    n_trees = trees.count()
    partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stands = max(min(n_trees, partitions), parts_of(n_trees, TASK_TREES))
    blocks = parts_of(queries.count(), QUERY_BLOCK)

    def run(trees: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(trees) and len(block):
            query_ids, vectors = block.column("vec_id").to_numpy().astype(np.int64), vector_rows(block.column("embedding"))
            for i in range(len(trees)):
                tree = trees.slice(i, 1).to_pylist()[0]
                search = Search(np.frombuffer(tree["ids"], np.int64),
                                np.frombuffer(tree["vectors"]).reshape(-1, tree["size"]),
                                np.frombuffer(tree["spans"], np.int32).reshape(-1, 4).tolist(),
                                np.frombuffer(tree["ranges"]).reshape(-1, 4).tolist(), query_ids, vectors, k, factor)
                real = np.isfinite(search.far)
                found.append((np.repeat(query_ids, real.sum(axis=1)), search.found[real], search.far[real]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["size", "stand", "block"]
    # Shards are numbered from 0 on, so that their remainders deal them out evenly.
    left = trees.withColumn("stand", (F.col("shard") % stands).cast("int")).withColumn("block", every(blocks))
    right = (queries.select("vec_id", "embedding", F.size("embedding").alias("size"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
             .withColumn("stand", every(stands)))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of ``vectors`` to each of ``queries``, nearest first.

    Both have (vec_id, embedding). A query's own id is no candidate. Queries with repeated
    ids count once.
    """
    trees = saved(build_trees(vectors), "vantage-point-trees")
    queries = queries.select("vec_id", "embedding").where(is_comparable(F.col("embedding"))).dropDuplicates(["vec_id"])
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (search_trees(trees, queries, k, factor).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of ``embeddings`` to each whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
