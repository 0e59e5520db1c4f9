"""Align the tokens that two tokenizers make of the same text.

Both cut a text into pieces of bytes. Where both cut at the same place, what lies before can be
matched apart from what follows. Such a shared cut is looked for near the middle of a stretch, by
bisecting the other tokenizer's cuts, and both halves are then treated alike. A stretch without a
shared cut inside is a group: the smallest run of tokens of one side that equals a run of the other.

Texts of a batch lie end to end, so that each step treats all stretches of all texts at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.storage import stored
from postwatch.llm.text import slices

#: Where byte-level vocabularies cut text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of token ids whose counts a task holds at once (about 13 bytes each); more pairs take more passes.
PAIRS = 8_000_000

#: Bytes of text whose tokens a task holds at once.
TEXT_BYTES = 500_000

Encoder = Callable[[list[str]], list[np.ndarray]]


def byte_level(vocabulary: str) -> tuple[Encoder, list[bytes]]:
    """An encoder for the JSON text of a byte-level BPE tokenizer, and the bytes of each id.

    Merges must be in the order of the ids, as training makes them. Names of special tokens are plain text.
    """
    model = json.loads(vocabulary)["model"]
    # Vocabularies write printable bytes as they are, and the others as the characters from U+0100 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's merges are not in the order of its ids")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        pieces[i] = token
    return lambda texts: [encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], pieces


def piece_level(model: bytes) -> tuple[Encoder, list[bytes]]:
    """An encoder for a SentencePiece model, which puts a blank before each text itself, and the bytes of each id."""
    encoding = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [bytes([int(encoding.id_to_piece(i)[1:-1], 16)]) if encoding.is_byte(i)
              else encoding.id_to_piece(i).replace("▁", " ").encode() for i in range(encoding.vocab_size())]
    return lambda texts: [np.array(ids, np.uint32) for ids in encoding.encode(texts, num_threads=1)], pieces


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in a whose values are in b too. Both ascend and end with the same value."""
    shared = np.zeros(len(a), bool)
    shared[-1:] = True
    low, high = np.zeros(1, np.int64), np.full(1, max(len(a) - 1, 0))
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        looking, away = np.flatnonzero(low < high), 0
        while len(looking):
            for at in {away, -away}:
                place = middle[looking] + at
                inside = (place >= low[looking]) & (place < high[looking])
                value = a[np.where(inside, place, 0)]
                hit = inside & (b[np.minimum(np.searchsorted(b, value), len(b) - 1)] == value)
                cut[looking[hit]] = place[hit]
                looking = looking[~hit]
            away += 1
            looking = looking[(middle[looking] - away >= low[looking]) | (middle[looking] + away < high[looking])]
        found = cut >= 0
        shared[cut[found]] = True
        low, high = (np.stack(x, 1).ravel() for x in ((low[found], cut[found] + 1), (cut[found], high[found])))
    return np.flatnonzero(shared)


def links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens whose bytes overlap. Each stretch between two cuts, of whichever side, is in one pair."""
    a, b = np.cumsum(a_sizes), np.cumsum(b_sizes)
    cuts = np.zeros((2, int(a[-1]) + 1 if len(a) else 1), bool)
    cuts[0, a], cuts[1, b] = True, True
    ends = np.flatnonzero(cuts.any(0))
    return tuple(np.cumsum(side, dtype=np.int64)[ends] - side[ends] for side in cuts)


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values, kind))


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """doc_id, a, b, a_groups, b_groups, links and groups_sha256 of each row of docs (doc_id, text).

    a and b are the token ids of both tokenizers for a blank and the text; a_groups and b_groups tell how
    many of them each group has. links has a number for each pair of tokens that overlap: a's id times the
    size of the second vocabulary, plus b's id. groups_sha256 is a digest of the groups, written like 5,7|9;3|4,6. All
    are empty where the text is null or empty, or where one side's tokens don't give back its
    bytes. Repeated rows stay; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    sent = context.broadcast((byte_vocabulary, piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Short numbers halve what tasks hold of a table's links; only two very large vocabularies need long ones.
    link, link_type = ("int", pa.int32()) if np.prod([len(s) for s in token_sizes(byte_vocabulary, piece_model)]) < 2**31 else ("long", pa.int64())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [byte_level(sent.value[0]), piece_level(sent.value[1])]
        sizes = [np.array([len(p) for p in pieces]) for _, pieces in sides]
        names = tuple([f"{i}{mark}" for mark in (",", end) for i in range(len(size))] for size, end in zip(sizes, "|;"))
        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [encode(texts) for encode, _ in sides]
                for i, text in enumerate(texts):
                    whole = b" " + text.encode()
                    # Byte-level tokens can only leave bytes out, not change them.
                    same = sizes[0][ids[0][i]].sum() == len(whole) and b"".join(map(sides[1][1].__getitem__, ids[1][i].tolist())) == whole
                    if not text or not same:
                        ids[0][i] = ids[1][i] = np.zeros(0, np.uint32)
                counts = [np.array([len(x) for x in side], np.int64) for side in ids]
                flat = [np.concatenate(side).astype(np.int64) for side in ids]
                a, b = (np.cumsum(size[x]) for size, x in zip(sizes, flat))
                ends = shared_cuts(a, b) if len(a) else np.zeros(0, np.int64)
                groups = [np.diff(at, prepend=-1) for at in (ends, np.searchsorted(b, a[ends]))]
                per_text = np.diff(np.searchsorted(ends, np.r_[0, np.cumsum(counts[0])]))
                at, to = links(*(size[x] for size, x in zip(sizes, flat)))
                # Two ways of cutting a group overlap in one pair more for each cut of either.
                linked = _lists(sum(counts) - per_text, flat[0][at] * len(sizes[1]) + flat[1][to], link_type)
                found = pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(_lists, counts, flat), *(_lists(per_text, g) for g in groups), linked],
                    ["doc_id", "a", "b", "a_groups", "b_groups", "links"])
                hashes = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in _group_text(found, names)]
                yield found.append_column("groups_sha256", pa.array(hashes, pa.string()))

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, a array<int>, b array<int>, a_groups array<int>, b_groups array<int>, links array<{link}>, groups_sha256 string")


def _links(batch: pa.RecordBatch, most: int = 250_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with up to so many links, a longer text alone; the row of each link, and the links."""
    counts = batch.column("links").value_lengths().to_numpy()
    ends, start = np.cumsum(counts, dtype=np.int64), 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
        part = batch.slice(start, stop - start)
        yield part, np.repeat(np.arange(stop - start), counts[start:stop]), part.column("links").flatten().to_numpy().astype(np.int64)
        start = stop


def count_links(aligned: DataFrame) -> DataFrame:
    """pair and documents: in how many rows each number of links occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, back = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            return pairs, np.bincount(back, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

        for batch in batches:
            for _, row, pair in _links(batch):
                most = int(pair.max(initial=0)) + 1
                held.append(np.unique(np.unique(row * most + pair) % most, return_counts=True))
                if sum(len(p) for p, _ in held) > 2_000_000:
                    held = [merged()]
                    if len(held[0][0]) > 1_000_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, held.pop())), ["pair", "documents"])
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged())), ["pair", "documents"])

    return aligned.select("links").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))


def _blocks(pairs: DataFrame, width: int) -> list[tuple[int, int]]:
    """Ranges of pair that hold about PAIRS rows each and don't split a first id. There are no more first ids than tokens."""
    counts = pairs.groupBy(F.floor(F.col("pair") / width).alias("id")).count().orderBy("id").toPandas()
    ranges, first, held = [], 0, 0
    for i, n in zip(counts["id"], counts["count"]):
        if held and held + n > PAIRS:
            ranges.append((first, int(i) * width))
            first, held = int(i) * width, 0
        held += n
    return [*ranges, (first, 2**62)]


def _group_text(batch: pa.RecordBatch, names: tuple[list[str], list[str]]) -> list[str]:
    """For each text its groups, like 5,7|9;3|4,6. names: for both sides the ids with a comma, then with the group's last mark."""
    lists = {c: batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("a", "b", "a_groups", "b_groups")}
    order, marked = [], []
    before = np.cumsum(lists["a_groups"]), np.r_[0, np.cumsum(lists["b_groups"])[:-1]] if len(lists["b_groups"]) else np.zeros(0, np.int64)
    shift = 0
    for side, other, name in (("a", before[1], names[0]), ("b", before[0], names[1])):
        sizes, ids = lists[f"{side}_groups"], lists[side]
        last = np.zeros(len(ids), np.int64)
        last[np.cumsum(sizes) - 1] = len(name) // 2
        order.append(np.arange(len(ids)) + np.repeat(other, sizes))
        marked.append(ids + last + shift)
        shift += len(name)
    codes = np.empty(len(lists["a"]) + len(lists["b"]), np.int64)
    codes[np.concatenate(order)] = np.concatenate(marked)
    words = list(map((names[0] + names[1]).__getitem__, codes.tolist()))
    ends = np.cumsum(batch.column("a").value_lengths().to_numpy() + batch.column("b").value_lengths().to_numpy())
    return ["".join(words[i:j])[:-1] for i, j in zip([0, *ends[:-1]], ends)]


def alignment_summary(aligned: DataFrame, width: int) -> DataFrame:
    """A line for each row of align_tokens: token, group and link counts, how usual its links are, and the digest.

    n_best counts links to the token that a's token is linked with in most documents, ties included; count_sum adds up
    the documents of all links. width: the size of the second vocabulary.
    """
    sizes = [F.size(c).cast("long").alias(n) for c, n in (("a", "n_a"), ("b", "n_b"), ("a_groups", "n_groups"), ("links", "n_links"))]
    aligned = aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", *sizes, "links", "groups_sha256")
    aligned = stored(aligned, "aligned-tokens")
    pairs = stored(count_links(aligned), "linked-tokens")
    context = aligned.sparkSession.sparkContext

    def usual(low: int, high: int) -> DataFrame:
        table = pairs.where((F.col("pair") >= low) & (F.col("pair") < high)).orderBy("pair").toArrow()
        pair, documents = (table[c].to_numpy() for c in ("pair", "documents"))
        first = np.flatnonzero(np.diff(pair // width, prepend=-1))
        most = np.repeat(np.maximum.reduceat(documents, first), np.diff(np.r_[first, len(pair)])) if len(pair) else documents
        sent = context.broadcast((pair, documents, documents == most))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair, documents, best = sent.value
            for batch in batches:
                for part, row, link in _links(batch):
                    here = (link >= low) & (link < high)
                    row, at = row[here], np.searchsorted(pair, link[here])
                    sums = [np.bincount(row, x[at], part.num_rows).astype(np.int64) for x in (best, documents)]
                    yield pa.RecordBatch.from_arrays([part.column("row"), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

        return aligned.select("row", "links").mapInArrow(look_up, "row long, n_best long, count_sum long")

    known = reduce(DataFrame.unionByName, [stored(usual(*block), "usual-links") for block in _blocks(pairs, width)])
    known = known.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(known, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_sizes(byte_vocabulary: str, piece_model: bytes) -> list[np.ndarray]:
    """The number of bytes of each id of both tokenizers."""
    return [np.array([len(p) for p in pieces]) for _, pieces in (byte_level(byte_vocabulary), piece_level(piece_model))]
