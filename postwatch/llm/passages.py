"""Benchmark passages inside training texts, also when they were changed a little.

An item that occurs with at most e edits shares nearly all of its character q-grams with the
text: of its m - q + 1 q-grams, e edits destroy at most q * e (the q-gram lemma). The shared
ones also lie on nearby diagonals, as text position less item position shifts by at most e.
So shared q-grams are counted in overlapping bands of diagonals. Only regions that reach the
bound are aligned, within their band, to count the edits exactly.

Upper case, punctuation and white space don't count: both sides are compared as lower-case
words with single blanks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.text import slices, text_bytes

Q = 12
#: Characters of benchmark text that tasks hold at once; a larger benchmark takes several passes.
BLOCK_CHARS = 1_000_000
#: Shared q-grams, and cells of alignments, that are worked on at once.
HITS, CELLS = 1_000_000, 4_000_000
_TABLE_BITS = 20

_PLAIN = np.full(256, 32, np.uint8)
for _a in (range(48, 58), range(97, 123), range(128, 256)):
    _PLAIN[_a.start : _a.stop] = _a
_PLAIN[65:91] = range(97, 123)


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as lower-case words with single blanks; their bounds; and where each byte stood."""
    data, bounds = text_bytes(texts)
    data = _PLAIN[data]
    blank = data == 32
    places = np.flatnonzero(~(blank[1:] & blank[:-1])) + 1 if len(data) else np.zeros(0, np.int64)
    places = np.r_[0, places] if len(data) else places
    return data[places], np.searchsorted(places, bounds), places


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((n + Q - 8,), "<u8", np.ascontiguousarray(data), strides=(1,))
    hashes = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= eight[Q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


class Items:
    """The q-grams of some benchmark items, ready to be looked up.

    edits: how many an occurrence may have; bound: the q-grams it shares then at least. Items
    too short to share any are looked for as they stand, see short_items.
    """

    def __init__(self, texts: list[str], edit_share: float):
        data, bounds, _ = _plain(pa.array(texts, pa.string()))
        self.texts = [data[a:b].tobytes().strip() for a, b in zip(bounds[:-1], bounds[1:])]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        most = np.maximum(self.sizes - Q + 1, 0)
        self.edits = np.minimum((self.sizes * edit_share).astype(np.int64), np.maximum(most - 1, 0) // Q)
        self.bound = most - Q * self.edits
        each = [_grams(np.frombuffer(t, np.uint8)) for t in self.texts]
        grams = np.concatenate([np.zeros(0, np.uint64), *each])
        item = np.repeat(np.arange(len(each)), [len(g) for g in each])
        order = np.argsort(grams, kind="stable")
        self.item = item[order]
        self.place = (np.arange(len(grams)) - np.searchsorted(item, item))[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.grams >> np.uint64(64 - _TABLE_BITS)] = True

    def short_items(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, start) wherever whole words are an item of under Q characters."""
        blank = np.flatnonzero(np.r_[True, data == 32])  # before the words that follow; the first text begins with one
        for size in np.unique(self.sizes[(self.sizes > 0) & (self.sizes < Q)]):
            start = blank[blank + size < len(data)]
            start = start[data[start + size] == 32]
            text = np.searchsorted(bounds, start, side="right") - 1
            inside = start + size < bounds[text + 1]
            start, text = start[inside], text[inside]
            words = np.ascontiguousarray(data[start[:, None] + np.arange(size)]).view(f"S{size}").ravel()
            for item in np.flatnonzero(self.sizes == size):
                for at in np.flatnonzero(words == self.texts[item]):
                    yield int(text[at]), int(item), int(start[at])

    def regions(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """(text, item, first diagonal of the band) where enough q-grams are shared."""
        grams = _grams(data)
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - _TABLE_BITS)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at] if len(at) else np.zeros(0, bool)
        at, found = at[same], found[same]
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends, start, band_limit = np.cumsum(self.count[found]), 0, len(data) + self.sizes.max(initial=0) + 2
        while start < len(at):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + HITS)))
            some, which = self.count[found[start:stop]], found[start:stop]
            entry = np.repeat(self.first[which] - np.cumsum(some) + some, some) + np.arange(some.sum())
            item = self.item[entry]
            diagonal = np.repeat(at[start:stop], some) - self.place[entry] + self.sizes.max()
            band = diagonal // (2 * self.edits[item] + 1)
            text = np.searchsorted(bounds, np.repeat(at[start:stop], some), side="right") - 1
            key = (text * len(self.sizes) + item) * band_limit + band
            # A band spans two steps; each q-gram counts for the two bands that hold it.
            new, number = np.unique(np.r_[key, key - 1], return_counts=True)
            keys, back = np.unique(np.r_[keys, new], return_inverse=True)
            counts = np.bincount(back, np.r_[counts, number]).astype(np.int64)
            start = stop
        item = keys // band_limit % max(len(self.sizes), 1)
        enough = counts >= self.bound[item]
        keys, item = keys[enough], item[enough]
        return keys // band_limit // max(len(self.sizes), 1), item, keys % band_limit * (2 * self.edits[item] + 1) - self.sizes.max(initial=0)


def align(patterns: list[bytes], regions: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits that turn each pattern into a part of its region, and where that part ends.

    Only alignments within the region's own band count, which starts at any of the first
    len(region) - len(pattern) + 1 places and leaves them neither left nor right. Each missing
    character takes one place to the left, so regions begin that much before the text searched.
    """
    size = np.array([len(p) for p in patterns])
    places = np.array([len(r) for r in regions]) - size + 1
    width = places.max()
    pattern = np.zeros((len(patterns), size.max()), np.uint8)
    text = np.zeros((len(patterns), size.max() + width), np.uint8)
    for i, (p, r) in enumerate(zip(patterns, regions)):
        pattern[i, : len(p)], text[i, : len(r)] = np.frombuffer(p, np.uint8), r
    shift = np.arange(width)
    barred = np.where(shift < places[:, None], 0, size.max() + width)
    cost = barred
    for row in range(size.max()):
        changed = cost + (text[:, row : row + width] != pattern[:, row, None])
        changed[:, :-1] = np.minimum(changed[:, :-1], cost[:, 1:] + 1)
        new = np.minimum.accumulate(changed - shift, axis=1) + shift
        cost = np.where(row < size[:, None], np.maximum(new, barred), cost)
    best = cost.argmin(1)
    return cost[np.arange(len(cost)), best], size + best


def search(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of each occurrence; start and end in characters of the whole text."""
    data, bounds, places = _plain(texts)
    text, item, diagonal = items.regions(data, bounds)
    edits, size = items.edits[item], items.sizes[item]
    # Regions have their full length at a text's ends too; zeros, which no item holds, stand beyond the text.
    first, last = diagonal - edits, diagonal + 2 * (2 * edits + 1) + size + edits
    # Blanks before a text's first word and after its last one are none of its characters.
    low, high = np.maximum(first, bounds[text] + (data[bounds[text]] == 32)), np.minimum(last, bounds[text + 1] - 1)
    found = {(t, i, start, start + int(items.sizes[i]), 0) for t, i, start in items.short_items(data, bounds)}
    step = max(1, CELLS // max(1, int((last - first).max(initial=1))))
    for i in range(0, len(text), step):
        some = range(i, min(i + step, len(text)))
        some = [j for j in some if high[j] - low[j] >= size[j] - edits[j]]
        if not some:
            continue
        regions = [np.pad(data[low[j] : high[j]], (low[j] - first[j], last[j] - high[j])) for j in some]
        cost, end = align([items.texts[item[j]] for j in some], regions)
        close = [(j, r[:e], int(c)) for j, r, e, c in zip(some, regions, end, cost) if c <= edits[j]]
        if not close:
            continue
        # The same alignment from the end backwards gives the start.
        turned = [np.pad(r[::-1][: size[j] + edits[j]], (edits[j], max(0, size[j] + edits[j] - len(r)))) for j, r, _ in close]
        _, back = align([items.texts[item[j]][::-1] for j, *_ in close], turned)
        found |= {(int(text[j]), int(item[j]), int(max(low[j], first[j] + len(r) - (n - edits[j]))),
                   int(min(first[j] + len(r), high[j])), c) for (j, r, c), n in zip(close, back)}
    if not found:
        return []
    raw, raw_bounds = text_bytes(texts)
    count = lambda t, place: int(np.count_nonzero((raw[raw_bounds[t] : place] & 0xC0) != 0x80))
    return sorted((t, i, count(t, places[a]), count(t, places[b - 1] + 1), e) for t, i, a, b, e in found)


def _blocks(benchmark: DataFrame, edit_share: float) -> Iterator[tuple[list, Items]]:
    """The benchmark's distinct texts with all their item_ids, in blocks of BLOCK_CHARS."""
    rows = benchmark.where("text is not null").groupBy("text").agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    ids, texts, held = [], [], 0
    for row in rows.orderBy("text").toLocalIterator():
        ids.append(row["ids"])
        texts.append(row["text"])
        held += len(row["text"])
        if held >= BLOCK_CHARS:
            yield ids, Items(texts, edit_share)
            ids, texts, held = [], [], 0
    if texts:
        yield ids, Items(texts, edit_share)


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """Where items of benchmark (item_id, text) occur in docs (doc_id, text).

    Returns doc_id, item_id, start, end (characters of the whole text, end exclusive) and
    edits, which are up to edit_share of the item's characters. Clean texts give no row. Items of
    under Q characters must stand unchanged between word bounds. Null items and those without letters or
    digits are never found; repeated rows of docs give repeated rows; other columns are ignored.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits int"
    passes = [docs.select("doc_id", "text").mapInArrow(_finder(docs, ids, items), f"doc_id {kinds[0]}, n int, start long, end long, edits int")
              .join(F.broadcast(_names(docs, ids, kinds[1])), "n").select("doc_id", F.explode("ids").alias("item_id"), "start", "end", "edits")
              for ids, items in _blocks(benchmark, edit_share)]
    found = docs.sparkSession.createDataFrame([], schema)
    for one in passes:
        found = found.unionByName(one)
    return found


def _names(docs: DataFrame, ids: list, kind: str) -> DataFrame:
    return docs.sparkSession.createDataFrame(list(enumerate(ids)), f"n int, ids array<{kind}>")


def _finder(docs: DataFrame, ids: list, items: Items) -> Callable:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                if found := search(part.column("text"), sent.value):
                    text, item, start, end, edits = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), pa.array(item, pa.int32()), pa.array(start, pa.int64()),
                         pa.array(end, pa.int64()), pa.array(edits, pa.int32())], ["doc_id", "n", "start", "end", "edits"])

    return find


def without_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The rows of docs, all columns kept, in whose text no item of benchmark occurs (see find_passages)."""
    for _, items in _blocks(benchmark, edit_share):
        docs = docs.mapInArrow(_cleaner(docs, items), docs.schema)
    return docs


def _cleaner(docs: DataFrame, items: Items) -> Callable:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                kept = np.ones(part.num_rows, bool)
                kept[[t for t, *_ in search(part.column("text"), sent.value)]] = False
                yield part.filter(pa.array(kept))

    return clean
