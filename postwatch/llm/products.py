"""The rows with the largest inner products, found exactly.

No product exceeds the two vectors' lengths multiplied. So vectors are processed by falling
length, and a query is done with them once its k-th best score is out of reach. Before
that, vectors are turned by the right singular vectors of the longest ones, which moves most of
their length into the first dimensions. The product over these, plus the lengths of both rests
multiplied, is a closer bound. Only pairs that it lets pass are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import stored
from postwatch.llm.vectors import dimension, packed, unpacked

#: The longest vectors, which give the rotation and each query's first bound. Any would give right results.
LONGEST = 4096
#: Share of the squared length that may lie beyond the first dimensions.
REST = 0.25
#: Queries that every task holds at once; more queries take more passes.
QUERIES = 1 << 16
#: Queries and vectors whose products are formed together.
TILE = 2048


def _first_per_group(group: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Of the places in order, where equal groups lie together, the first k of each group."""
    sorted_group = group[order]
    starts = np.flatnonzero(np.r_[True, sorted_group[1:] != sorted_group[:-1]]) if len(order) else np.zeros(0, np.int64)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k]


class Search:
    """Queries, and the best rows found for each so far."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, least: np.ndarray, rotation: np.ndarray, first: int, k: int):
        self.ids, self.x, self.least, self.rotation, self.first, self.k = ids, x, least.astype(float), rotation, first, k
        self.length = np.linalg.norm(x.astype(float), axis=1)
        self.parts = self._parts(x)
        self.found = np.zeros((3, 0), np.int64)  # query, vec_id, score

    def _parts(self, x: np.ndarray) -> np.ndarray:
        """The first dimensions after rotation, and the length of the rest: their products add up to the bound."""
        turned = x @ self.rotation
        return np.c_[turned[:, : self.first], np.linalg.norm(turned[:, self.first :], axis=1)]

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Search a tile of vectors."""
        # Of equal vectors only the k with the smallest ids can be among the best, and one more may be the query itself.
        _, same = np.unique(np.ascontiguousarray(x).view(f"V{8 * x.shape[1]}").ravel(), return_inverse=True)
        kept = _first_per_group(same, np.lexsort((ids, same)), self.k + 1)
        ids, x = ids[kept], x[kept]
        longest = np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0))
        slack = 0.5 + 1e-9 * self.length * longest  # scores are whole; the rest is for rounding
        open_ = np.flatnonzero(self.length * longest >= self.least - slack)
        if not len(open_):
            return
        parts = self._parts(x).T
        for i in range(0, len(open_), TILE):
            queries = open_[i : i + TILE]
            query, row = np.nonzero(self.parts[queries] @ parts >= (self.least - slack)[queries, None])
            query = queries[query]
            for j in range(0, len(query), TILE * 64):
                q, r = query[j : j + TILE * 64], row[j : j + TILE * 64]
                score = (self.x[q] * x[r]).sum(1)
                good = (score >= self.least[q]) & (self.ids[q] != ids[r])
                self.found = np.c_[self.found, np.stack([q[good], ids[r][good], score[good]])]
                if self.found.shape[1] > 2 * self.k * len(self.ids):
                    self.trim()

    def trim(self) -> None:
        """Keep the k best rows of each query; a full list raises its bound."""
        query, ids, score = self.found
        kept = _first_per_group(query, np.lexsort((ids, -score, query)), self.k)
        self.found = self.found[:, kept]
        count = np.bincount(self.found[0], minlength=len(self.ids))
        worst = np.full(len(self.ids), np.inf)
        np.minimum.at(worst, self.found[0], self.found[2].astype(float))
        self.least = np.where(count >= self.k, np.maximum(self.least, worst), self.least)


def _first_bounds(queries: DataFrame, ids: np.ndarray, longest: np.ndarray, k: int) -> DataFrame:
    """queries with least: the k-th best score among the longest vectors, as low as can be if there are fewer."""
    size = longest.shape[1]

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.full(batch.num_rows, -np.inf)
            own, x = batch.column(1).to_numpy(), unpacked(batch.column(2), size)
            if len(ids) > k:
                for i in range(0, len(x), TILE):
                    scores = x[i : i + TILE].astype(float) @ longest.T.astype(float)
                    scores[own[i : i + TILE, None] == ids] = -np.inf
                    # Rounded, so somewhat lower than it might be.
                    kth = np.partition(scores, -k, axis=1)[:, -k]
                    least[i : i + TILE] = kth - 1e-9 * np.abs(kth)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], [*batch.schema.names, "least"])

    return queries.mapInArrow(bound, "n long, vec_id long, x binary, least double")


def largest_products(embeddings: DataFrame, queries: Column, k: int = 20, factor: int = 64) -> DataFrame:
    """For each row of embeddings (vec_id, embedding) where queries holds, the k others with the largest inner products.

    Entries are taken times factor and rounded down. Returns query_id, rank (from 1), vec_id and
    score; equal scores are ranked by vec_id. With fewer than k others, all are returned. A row is no
    result of its own vec_id. Repeated rows are queries and results of their own. Rows that
    vectors.packed leaves out take no part; an empty table gives no rows. Scores must fit a long.
    """
    spark = embeddings.sparkSession
    size = dimension(embeddings)
    vectors = stored(packed(embeddings, factor, size).withColumn("vec_id", F.col("vec_id").cast("long")), "vectors")
    order = [F.desc("square"), F.col("vec_id")]
    longest = vectors.orderBy(*order).limit(LONGEST).toArrow().combine_chunks()
    if not size or not longest.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ids, x = longest["vec_id"].to_numpy(), unpacked(pa.concat_arrays(longest["x"].chunks), size)
    _, values, turned = np.linalg.svd(x.T.astype(float) @ x)
    beyond = 1 - np.cumsum(values) / max(values.sum(), 1)
    first = int(np.argmax(beyond <= REST)) + 1
    by_length = stored(vectors.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "x"), "vectors-by-length")
    chosen = vectors.where(queries).select(F.monotonically_increasing_id().alias("n"), "vec_id", "x")
    chosen = stored(_first_bounds(chosen, ids, x, k), "vector-queries")
    passes = -(-chosen.count() // QUERIES)
    found = spark.createDataFrame([], "n long, query_id long, vec_id long, score long")
    for i in range(passes):
        some = chosen.where(F.pmod(F.xxhash64("n"), F.lit(passes)) == i).toArrow()
        found = found.unionByName(stored(_searched(by_length, some, turned.T, first, k), "vector-scores"))
    best = Window.partitionBy("n").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searched(vectors: DataFrame, queries: pa.Table, rotation: np.ndarray, first: int, k: int) -> DataFrame:
    """n, query_id, vec_id and score of each query's k best rows in every task."""
    numbers, ids, least = (queries[c].to_numpy() for c in ("n", "vec_id", "least"))
    size = len(rotation)
    x = unpacked(pa.concat_arrays(queries["x"].chunks) if queries.num_rows else pa.array([], pa.binary()), size)
    sent = vectors.sparkSession.sparkContext.broadcast((ids, x, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(*sent.value, rotation, first, k)
        for batch in batches:
            for i in range(0, batch.num_rows, TILE):
                part = batch.slice(i, TILE)
                state.add(part.column(0).to_numpy(), unpacked(part.column(1), size))
        state.trim()
        query, other, score = state.found
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (numbers[query], ids[query], other, score)], ["n", "query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "n long, query_id long, vec_id long, score long")
