"""Which communities share their authors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.operators.removals import AUTHOR_MARKER
from postwatch.session import checkpoint_root

#: Communities that one task compares with all others.
BLOCK = 100
#: Lists of communities that are compared at a time; bounds a task's memory.
LISTS = 100


def related_communities(posts: DataFrame, keep: int = 5, broad: int = 1000) -> DataFrame:
    """Per community, the ``keep`` others with the most similar sets of authors (shared over all authors of both).

    Communities are numbered by name and dealt to tasks in blocks.  A block gets, for
    each author of its communities, the list of all communities of that
    author, and counts the authors that each pair has in common as a product
    of matrices.  So pairs are never rows of a table, however many communities
    an author writes in.  Lists of over ``broad`` communities come in pieces.

    A job that numbers the communities runs as soon as this is called; its
    small table goes to the checkpoint folder.
    """
    checkpoint_root(posts.sparkSession)
    authors = posts.filter(F.col("author").isNotNull() & (F.col("author") != AUTHOR_MARKER) & F.col("community").isNotNull())
    members = authors.select("community", "author").distinct()
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("authors")).orderBy("community")
    places = sizes.rdd.zipWithIndex().map(lambda x: (*x[0], x[1])).toDF("community string, authors long, place long").checkpoint()
    total = places.count()

    # One number holds a community's place by name and, in its lower half, how many authors it has.
    number = F.shiftleft("place", 32).bitwiseOR(F.col("authors")).alias("number")
    block = F.floor(F.col("place") / BLOCK).cast("int").alias("block")
    numbered = members.join(places, "community").select("author", block, number)
    mine = numbered.groupBy("author", "block").agg(F.collect_list("number").alias("mine"))
    others = numbered.groupBy("author").agg(F.collect_list("number").alias("all")).filter(F.size("all") > 1)
    pieces = F.expr(f"transform(sequence(1, size(all), {broad}), i -> slice(all, i, {broad}))")
    lists = mine.join(others.select("author", F.explode(pieces).alias("others")), "author").select("block", "mine", "others")
    ranked = lists.repartitionById(max(-(-total // BLOCK), 1), "block").select("mine", "others").mapInArrow(
        _most_similar(total, keep), "a long, position int, b long, shared_authors long, similarity double")
    name = lambda place, community: places.select(F.col("place").alias(place), F.col("community").alias(community))
    return ranked.join(name("a", "community"), "a").join(name("b", "related"), "b").select(
        "community", "position", "related", "shared_authors", "similarity")


def _matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in some lists, and a row for each list with ones where it has them."""
    numbers, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    has = np.zeros((len(lists), len(numbers)), np.float32)
    has[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), column] = 1
    return numbers, has


def _most_similar(total: int, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, authors, first = np.zeros((BLOCK, total), np.int32), np.zeros(total, np.int64), None
        for batch in batches:
            for at in range(0, batch.num_rows, LISTS):
                (a, in_a), (b, in_b) = (_matrix(c) for c in batch.slice(at, LISTS).columns)
                first = (a[0] >> 32) // BLOCK * BLOCK
                authors[b >> 32] = b & 0xFFFFFFFF
                shared[np.ix_((a >> 32) - first, b >> 32)] += (in_a.T @ in_b).astype(np.int32)
        found = []
        for a in range(first, min(first + BLOCK, total)) if first is not None else ():
            both = shared[a - first]
            both[a] = 0
            b = np.flatnonzero(both)
            similarity = both[b] / (authors[a] + authors[b] - both[b])
            if len(b) > keep:  # sort only what can be among the first
                able = similarity >= np.partition(similarity, -keep)[-keep]
                b, similarity = b[able], similarity[able]
            best = np.argsort(-similarity, kind="stable")[:keep]  # equal ones stay in the order of their names
            found += [(a, i, b[x], both[b[x]], similarity[x]) for i, x in enumerate(best, 1)]
        if found:
            columns = zip(("a", "position", "b", "shared_authors", "similarity"), zip(*found), (np.int64, np.int32, np.int64, np.int64, float))
            yield pa.RecordBatch.from_pydict({name: np.array(values, kind) for name, values, kind in columns})

    return rank
