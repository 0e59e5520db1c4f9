"""Embeddings as whole numbers, packed so that tasks can work on many at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors with entries up to 32,767 take 2 bytes an entry, others 8.
_KINDS = (np.dtype("<i2"), np.dtype("<i8"))


def dimension(embeddings: DataFrame) -> int:
    """The length that most vectors have, the larger one of two equally frequent ones; 0 without vectors."""
    sizes = embeddings.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def packed(embeddings: DataFrame, factor: int, size: int) -> DataFrame:
    """vec_id, x (binary) and square of each row of embeddings (vec_id, embedding).

    x holds every entry times factor, rounded down; square is the sum of its squares. Rows without
    vec_id, without a vector, with one of another length than size, or with an entry that is null
    or not finite are left out. Repeated rows stay; other columns are ignored. Equal vectors have equal x.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usual = pc.equal(pc.list_value_length(batch.column(1)), size)
            batch = batch.filter(pc.and_(pc.fill_null(usual, False), pc.is_valid(batch.column(0))))
            values = pc.fill_null(batch.column(1).flatten().cast(pa.float64()), float("nan"))
            values = values.to_numpy(zero_copy_only=False).reshape(-1, size)
            finite = np.isfinite(values).all(1)
            x = np.clip(np.floor(values[finite] * factor), -(2.0**63), 2.0**63 - 1024).astype(np.int64)
            ids = batch.column(0).filter(pa.array(finite))
            short = (np.abs(x) < 2**15).all(1)
            for chosen, dtype in zip((short, ~short), _KINDS):
                rows = np.ascontiguousarray(x[chosen].astype(dtype))
                cells = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size * dtype.itemsize), len(rows), [None, pa.py_buffer(rows)])
                square = (x[chosen].astype(float) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids.filter(pa.array(chosen)), cells.cast(pa.binary()), pa.array(square)], ["vec_id", "x", "square"])

    if not size:
        return embeddings.sparkSession.createDataFrame([], f"vec_id {kind}, x binary, square double")
    return embeddings.select("vec_id", "embedding").mapInArrow(pack, f"vec_id {kind}, x binary, square double")


def unpacked(x: pa.Array, size: int) -> np.ndarray:
    """The vectors of a column x of packed, a row for each."""
    rows = np.empty((len(x), size), np.int64)
    sizes = pc.binary_length(x).to_numpy(zero_copy_only=False)
    for dtype in _KINDS:
        at = np.flatnonzero(sizes == size * dtype.itemsize)
        if len(at):
            rows[at] = np.frombuffer(b"".join(x.take(pa.array(at)).to_pylist()), dtype).reshape(-1, size)
    return rows
