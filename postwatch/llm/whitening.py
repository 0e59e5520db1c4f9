"""Whiten embeddings: measure them along their principal directions, each scaled to unit variance.

The directions are singular vectors of the centred vectors X, found by bidiagonalisation.
A step takes a direction v, forms u = Xv and then Xᵀu, and what is new in the result is
the next direction. Each task does both products on its own rows, so a step is one pass that
returns a few numbers. u, which is as long as the table, is never kept: it is X times a short
vector, and that is kept instead. Every v and every u is made orthogonal to all earlier
ones. After as many steps as there are dimensions the process is complete, and the small
bidiagonal matrix has the singular values of X, repeated ones included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.storage import stored
from postwatch.llm.vectors import dimension, packed, unpacked

#: Bytes of vectors in one row of the table that the passes read.
BLOCK_BYTES = 1 << 20
#: Numbers below this share of the largest one count as zero.
NOTHING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of whole numbers.

    rows: how many distinct vectors it was fitted to; sums: their sum in each dimension; axes: unit
    directions by falling variance; variances: those along axes; total: that of all dimensions;
    identity_error: how far the covariance of the whitened vectors is from the identity.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.rows, 1)) @ (self.axes / np.sqrt(self.variances)[:, None]).T


def _blocks(distinct: DataFrame, size: int) -> DataFrame:
    """The vectors x in few large rows."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, BLOCK_BYTES // (8 * size))
            for i in range(0, batch.num_rows, step):
                x = unpacked(batch.column(0).slice(i, step), size)
                narrow = np.abs(x).max() < 2**15
                yield pa.RecordBatch.from_arrays([pa.array([bool(narrow)]), pa.array([x.astype("<i2" if narrow else "<i8").tobytes()])], ["narrow", "x"])

    return distinct.mapInArrow(join, "narrow boolean, x binary")


def _summed(blocks: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of of(vectors), a short array, over all blocks."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for narrow, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                one = of(np.frombuffer(x, "<i2" if narrow else "<i8").reshape(-1, size))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = blocks.mapInArrow(part, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("at").collect()])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """An upper bidiagonal matrix B and orthonormal rows V such that X = U B V for some orthonormal U.

    product(w) returns |Xw|², followed by XᵀXw.
    """
    draw = np.random.default_rng(1)
    v_all, w_all, t_all = np.zeros((size, size)), np.zeros((size, size)), np.zeros((size, size))
    b = np.zeros((size, size))

    def new(v: np.ndarray, j: int) -> np.ndarray:
        for _ in range(2):  # the second time removes what rounding left
            v = v - v_all[:j].T @ (v_all[:j] @ v)
        return v

    v = draw.normal(size=size)
    for j in range(size):
        v_all[j] = v / np.linalg.norm(v)
        # Row i of t_all is Xᵀu_i, so this takes from Xv what lies along earlier u.
        w = v_all[j] - w_all[:j].T @ (t_all[:j] @ v_all[j])
        square, *back = product(w)
        b[j, j] = np.sqrt(square)
        if b[j, j] > NOTHING * b.max():
            w_all[j], t_all[j] = w / b[j, j], np.array(back) / b[j, j]
        else:
            b[j, j] = 0
        if j + 1 < size:
            v = new(t_all[j], j + 1)
            b[j, j + 1] = np.linalg.norm(v)
            if b[j, j + 1] <= NOTHING * b.max():  # nothing new along this path: go on from a fresh direction
                b[j, j + 1], v = 0, new(draw.normal(size=size), j + 1)
    return b, v_all


def learn_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Fit to the distinct x of vectors (see vectors.packed). Directions without variance are left out."""
    blocks = stored(_blocks(vectors.select("x").distinct(), size), "distinct-vectors")
    sums = _summed(blocks, size, lambda x: np.r_[len(x), x.sum(0, dtype=np.int64)], "long")
    if not len(sums):
        return Whitening(0, np.zeros(size, np.int64), np.zeros((0, size)), np.zeros(0), 0.0)
    rows, sums = int(sums[0]), sums[1:]
    mean = sums / rows

    def product(w: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.r_[u @ u, u @ centred]

        return _summed(blocks, size, both)

    b, v = bidiagonalise(product, size)
    _, values, turned = np.linalg.svd(b)
    keep = np.flatnonzero(values[:components] > NOTHING * values[0])
    fitted = Whitening(rows, sums, turned[keep] @ v, values[keep] ** 2 / rows, float((values**2).sum() / rows))
    if not len(keep):
        return fitted

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted(x)
        return (white.T @ white).ravel()

    error = np.abs(_summed(blocks, size, moments).reshape(len(keep), -1) / rows - np.eye(len(keep))).max()
    return Whitening(rows, sums, fitted.axes, fitted.variances, fitted.total, float(error))


def whitened(embeddings: DataFrame, components: int = 4, factor: int = 256) -> DataFrame:
    """Each row of embeddings (vec_id, embedding) along the main directions of all of them.

    Entries are taken times factor and rounded down. Returns for each row and component, from 1 on:
    vec_id, component, n (distinct vectors), deviation (n² times the squared distance from the mean times
    n², exact; null beyond a long's range), whitened, explained (the component's share of all variance) and
    identity_error. Repeated rows stay, and weigh once in the fit. Rows that vectors.packed leaves out give
    none, and so do components without variance: a single distinct vector, or an empty table, gives no rows.
    """
    size = dimension(embeddings)
    vectors = packed(embeddings, factor, size)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not size:
        return embeddings.sparkSession.createDataFrame([], schema)
    vectors = stored(vectors.select("vec_id", "x"), "vectors")
    model = learn_whitening(vectors, size, components)
    k = len(model.axes)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unpacked(batch.column(1), size)
            rough = ((float(model.rows) * x - model.sums) ** 2).sum(1)
            exact = ((model.rows * x - model.sums) ** 2).sum(1)
            deviation = pa.array(exact, mask=rough > 2.0**63 * (1 - 1e-12))
            row = pa.array(np.repeat(np.arange(len(x)), k))
            every = lambda values, kind: pa.array(np.tile(values, len(x)), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), every(np.arange(1, k + 1), pa.int32()), every([model.rows] * k, pa.int64()), deviation.take(row),
                 pa.array(model(x).ravel()), every(model.variances / model.total, pa.float64()), every([model.identity_error] * k, pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(measure, schema) if k else embeddings.sparkSession.createDataFrame([], schema)
