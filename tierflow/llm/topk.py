"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors are dealt to shards by a hash, and each shard builds a ball tree: nodes
hold a centre and a radius, which bound the inner product of a query with
anything inside. A search visits the child with the higher bound first and
skips every node whose bound is below the query's current k-th best score.
That score is shared: each query first searches one shard, and the k-th score
found there is where the search of all shards starts.

Queries are handled in blocks against whole shards, so a task holds one
shard and one block, whatever the table's size. Vectors that are NULL or hold
NULL, NaN or infinite components take no part. Shorter vectors count as filled
up with zeros. Equal scores go to the smaller id, a NULL id last; a row is never its own
result, but other rows with its id may be.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.sources.tables import checkpointed

SHARD_ROWS, BLOCK_ROWS = 8192, 4096
LEAF_ROWS = 64
_NO_ID = np.iinfo(np.int64).max
_LEAST = -np.inf


class BallTree:
    """A ball tree over the rows of a matrix of whole numbers."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.vectors = vectors
        self.nodes: list[tuple[np.ndarray, float, int, int, int, int]] = []
        self._build(0, len(vectors))
        self.ids, self.copies, self.vectors = ids[self.order], copies[self.order], vectors[self.order]

    def _build(self, lo: int, hi: int) -> int:
        rows = self.vectors[self.order[lo:hi]]
        centre = rows.mean(axis=0)
        off = rows - centre
        at = len(self.nodes)
        self.nodes.append((centre, float(np.sqrt((off * off).sum(axis=1).max(initial=0.0))), lo, hi, -1, -1))
        if hi - lo > LEAF_ROWS:
            # Cut at the median along the line from the centre to the farthest row.
            far = off[(off * off).sum(axis=1).argmax()]
            middle = (hi - lo) // 2
            self.order[lo:hi] = self.order[lo:hi][np.argpartition(off @ far, middle)]
            left, right = self._build(lo, lo + middle), self._build(lo + middle, hi)
            self.nodes[at] = (*self.nodes[at][:4], left, right)
        return at


class Search:
    """The k best rows so far for a block of queries."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.copies, self.vectors, self.k = ids, copies, vectors, k
        self.length = np.sqrt((vectors * vectors).sum(axis=1))
        self.scores = np.full((len(ids), k), _LEAST)
        self.found = np.full((len(ids), k), _NO_ID)
        self.kth = floor.copy()

    def bounds(self, tree: BallTree, node: int, queries: np.ndarray) -> np.ndarray:
        """No row in the node has a larger inner product; half a unit covers rounding, as scores are whole."""
        centre, radius, *_ = tree.nodes[node]
        bound = self.vectors[queries] @ centre + self.length[queries] * radius
        return bound + 0.5 + 1e-9 * np.abs(bound)

    def visit(self, tree: BallTree, node: int, queries: np.ndarray) -> None:
        queries = queries[self.bounds(tree, node, queries) >= self.kth[queries]]
        if not len(queries):
            return
        _, _, lo, hi, left, right = tree.nodes[node]
        if left < 0:
            self._take(tree, lo, hi, queries)
            return
        first = self.bounds(tree, left, queries) >= self.bounds(tree, right, queries)
        self.visit(tree, left, queries[first])
        self.visit(tree, right, queries)
        self.visit(tree, left, queries[~first])

    def _take(self, tree: BallTree, lo: int, hi: int, queries: np.ndarray) -> None:
        scores = self.vectors[queries] @ tree.vectors[lo:hi].T
        own = (self.ids[queries, None] == tree.ids[lo:hi]) & (self.copies[queries, None] == tree.copies[lo:hi])
        scores[own] = _LEAST
        better = (scores >= self.kth[queries, None]).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.found[queries], np.broadcast_to(tree.ids[lo:hi], (len(queries), hi - lo))])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.kth[queries] = np.maximum(self.kth[queries], self.scores[queries, -1])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros. Sums of products of whole numbers stay exact below 2**53."""
    lists = column.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _each(n: int) -> Column:
    """A row for every number below n."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query", "query_copy", "vec_id", "score")})
        width = max(max(t.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (rows["vector"], queries["asked"])), 1)
        tree = BallTree(rows["vec_id"].fill_null(_NO_ID).to_numpy(), rows["copy"].to_numpy(), _matrix(rows["vector"], width))
        search = Search(queries["query"].to_numpy(), queries["query_copy"].to_numpy(), _matrix(queries["asked"], width), queries["floor"].to_numpy(), k)
        search.visit(tree, 0, np.arange(queries.num_rows))
        at, place = np.nonzero(search.scores > _LEAST)
        found = search.found[at, place]
        return pa.table({"query": search.ids[at], "query_copy": search.copies[at],
                         "vec_id": pa.array(found, mask=found == _NO_ID), "score": search.scores[at, place].astype(np.int64)})
    return run


def nearest(vectors: DataFrame, queries: str, k: int = 5) -> DataFrame:
    """The k rows with the largest inner products for every row of `vectors` that fulfils `queries`.

    `vectors` has vec_id and vector, an array of whole numbers as doubles.
    Columns: query, rank (from 1), vec_id, score.
    """
    # Rows with one id are told apart by a number, which the checkpoint makes lasting.
    rows = checkpointed(vectors.select("vec_id", "vector", F.monotonically_increasing_id().alias("copy")))
    asked = rows.where(queries).where("vec_id IS NOT NULL").selectExpr("vec_id AS query", "copy AS query_copy", "vector AS asked")
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "copy"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_copy", "query"), F.lit(blocks)))

    def searched(questions: DataFrame) -> DataFrame:
        questions = questions.withColumnsRenamed({"shard": "_shard", "block": "_block"})
        return rows.withColumn("block", _each(blocks)).groupBy("shard", "block").cogroup(questions.groupBy("_shard", "_block")).applyInArrow(
            _search(k), "query long, query_copy long, vec_id long, score long")

    # Each block starts in one shard; the k-th score found there is a floor for all others.
    home = asked.withColumn("shard", F.pmod("block", F.lit(shards))).withColumn("floor", F.lit(float("-inf")))
    floors = searched(home).groupBy("query", "query_copy").agg(F.min("score").cast("double").alias("_kth"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") == k)
    started = asked.join(floors, ["query", "query_copy"], "left").select(
        *asked.columns, F.coalesce("_kth", F.lit(float("-inf"))).alias("floor"), _each(shards).alias("shard"))
    order = "PARTITION BY query, query_copy ORDER BY score DESC, vec_id ASC NULLS LAST"
    return searched(started).selectExpr("query", f"row_number() OVER ({order}) AS rank", "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components in steps of 1/256."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    whole = table.where("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    scaled = whole.selectExpr("vec_id", "transform(embedding, x -> double(floor(256 * double(x)))) AS vector")
    return nearest(scaled, "vec_id % 50 = 0").withColumnRenamed("query", "query_id")
