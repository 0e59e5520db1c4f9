"""Whole texts as byte arrays: word bounds and word hashes for many documents at once.

Python tasks get their rows as Arrow batches. The functions here view a batch's texts as
one byte array, so that counting and hashing run over all of its documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one array holds; a single longer text has an array of its own.
SLICE_BYTES = 2_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"of": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together take up to most bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a newline, and the bounds of each.

    Text i lies at bounds[i] .. bounds[i + 1] - 1. A null counts as an empty text.
    """
    empty, end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, end)
    bounds = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = ended.buffers()[2]
    if data is None or not len(ended):
        return np.zeros(0, np.uint8), np.zeros(len(ended) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _power(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(size, _FACTOR if kind == "of" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:size]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of data[start:end] for each pair of bounds."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("of", len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power("inverse", len(data) + 1)[starts]
    return (hashes ^ (hashes >> np.uint64(29))) * _FACTOR
