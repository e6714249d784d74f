"""Exact nearest vectors by distributed histogram selection.

For each query the k-th best score over all vectors is located without sorting:
every task scores its vectors against the queries and counts scores in bins; the
summed bins show in which bin the k-th score lies, and that bin is divided again
until it holds a single score.  A last pass keeps what reaches the k-th score.

Queries are taken in blocks of bounded size, each against all vectors.  A task
reports only its highest bins up to k scores, and of ties at the k-th score only
the k smallest ids: more of them can never count.

Scores are integer inner products and exact.  Defined cases: vectors that are
null, have no id or hold a null or non-finite component take no part; missing
components count as zero; with fewer than k candidates all are returned; an id
that stands in several rows is asked once, and each of its rows is a candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024
ROWS_AT_ONCE = 2048


def quantised(vector: Column | str, scale: int = 1024) -> Column:
    """floor(scale * x) of every component, null unless all are finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class _Block:
    """Some queries with the score interval in which the k-th best of each lies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bound: int, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.low = np.full(len(ids), -bound, np.int64)  # smallest score that may be the k-th
        self.need = np.full(len(ids), k, np.int64)  # how many of the interval's scores count
        self.span = 2 * bound + 1  # of the interval

    @property
    def width(self) -> int:
        """Of a bin."""
        return -(-self.span // BINS)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, score matrix) of some vectors at a time; a query's own score is masked."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            flat = batch.column(1).flatten().to_numpy().astype(self.vectors.dtype, copy=False)
            matrix = flat.reshape(len(ids), -1)
            for i in range(0, len(ids), ROWS_AT_ONCE):
                some = ids[i:i + ROWS_AT_ONCE]
                score = (matrix[i:i + ROWS_AT_ONCE] @ self.vectors.T).astype(np.int64)
                score[some[:, None] == self.ids] = np.iinfo(np.int64).min
                yield some, score

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(query, bin, need, n): the highest bins of each query that hold up to k scores."""
        counts = np.zeros((len(self.ids), BINS), np.int64)
        offsets = np.arange(len(self.ids)) * BINS
        for _, score in self.scores(batches):
            bins = (score - self.low) // self.width
            inside = (score >= self.low) & (score < self.low + self.span)
            counts += np.bincount((bins + offsets)[inside], minlength=counts.size).reshape(counts.shape)
        over = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, at = np.nonzero((counts > 0) & (over < self.k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(at), pa.array(self.need[query]), pa.array(counts[query, at])],
            names=["query", "bin", "need", "n"])

    def winners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(query_id, vec_id, score) over the k-th score, and the smallest ids at it."""
        ties: list[np.ndarray] = [np.empty(0, np.int64)] * len(self.ids)
        for ids, score in self.scores(batches):
            row, query = np.nonzero(score > self.low)
            yield self._rows(query, ids[row], score[row, query])
            for q in np.flatnonzero((score == self.low).any(axis=0)):
                ties[q] = np.sort(np.concatenate([ties[q], ids[score[:, q] == self.low[q]]]))[:self.k]
        query = np.repeat(np.arange(len(ties)), [len(t) for t in ties])
        yield self._rows(query, np.concatenate(ties), self.low[query])

    def _rows(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(ids), pa.array(score)],
            names=["query_id", "vec_id", "score"])


def _search(vectors: DataFrame, block: _Block) -> DataFrame:
    """Narrow the block's intervals to the k-th scores, then fetch the winners."""
    best = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    while block.span > 1:
        bins = vectors.mapInArrow(block.histogram, "query long, bin long, need long, n long")
        kth = (
            bins.groupBy("query", "bin", "need").agg(F.sum("n").alias("n"))
            .withColumn("over", F.coalesce(F.sum("n").over(best), F.lit(0)))
            .where("over < need").groupBy("query").agg(F.min("bin").alias("bin"), F.max("over").alias("over"))
        ).collect()  # one row per query of the block
        width = block.width
        for row in kth:
            block.low[row["query"]] += row["bin"] * width
            block.need[row["query"]] -= row["over"]
        block.span = width
    return vectors.mapInArrow(block.winners, "query_id long, vec_id long, score long")


def exact_top_k(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 10,
                scale: int = 1024, block_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries by id.
    Ties go to the smaller id.
    """
    parts = vectors.select("vec_id", quantised("embedding", scale).alias("v")).where("v IS NOT NULL AND vec_id IS NOT NULL")
    sizes = parts.agg(F.max(F.size("v")).alias("dims"), F.count_if(is_query(F.col("vec_id"))).alias("queries"),
                      F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).first()
    dims, bound = sizes["dims"] or 1, int(sizes["square"] or 0) + 1  # no score exceeds the largest square
    whole = parts.select("vec_id", F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("long"), dims)),
                                           1, dims).alias("v"))
    exact = np.float64 if bound < 2 ** 52 else np.int64
    blocks = max(1, -(-2 * sizes["queries"] // block_rows))  # half full on average
    found = []
    for i in range(blocks):
        rows = whole.where(is_query(F.col("vec_id")) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)
                           ).groupBy("vec_id").agg(F.min("v").alias("v")).toPandas().sort_values("vec_id")
        if len(rows):
            block = _Block(rows["vec_id"].to_numpy(np.int64), np.stack(rows["v"].to_list()).astype(exact),
                           bound, k)
            found.append(_search(whole, block))
    if not found:
        return whole.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score").where("false")
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
