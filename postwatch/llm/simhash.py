"""Near-duplicate texts by SimHash: fingerprints, and a trie self-join that links them.

A fingerprint has 64 bits; texts whose shingles mostly agree differ in few of them. To find
all pairs within a few bits, fingerprints are seen as leaves of a binary trie. The join walks
pairs of nodes of equal depth from the top, adds up the bits in which their paths differ and
leaves a pair as soon as the sum passes the budget.

The walk is dealt out to tasks by pigeonhole: two fingerprints that differ in at most k bits
agree in one of k + 1 blocks of bits. Each fingerprint goes to k + 1 tries, each with another
block on top, and each subtrie below one block value is joined with itself alone. Where many
fingerprints share a block, that node is split further down into pairs of child nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postwatch.llm.components import connected
from postwatch.llm.storage import stored, unused

BITS = 64
#: Leaves of one node pair that a task walks at once; larger pairs are split by their next bits.
NODE_LEAVES = 20_000
#: Bits by which a large node pair goes down at a time.
SPLIT_BITS = 6
#: Shingles whose bits are counted at once.
SHINGLES = 1 << 16
SELF, LEFT, RIGHT = 0, 1, 2

_hash = partial(xxh64_intdigest, seed=42)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text's word shingles, repeats included; 0 for a text without words.

    Words are lower-cased (A-Z) and split at ASCII white space. A bit is 1 if it is set in
    over half of the shingles' hashes. A text with fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    hashes = map(_hash, map(b" ".join, zip(*(words[i:] for i in range(size)))))
    ones, left = np.zeros(BITS, np.int64), total
    while left:
        part = np.fromiter(hashes, np.uint64, min(left, SHINGLES))
        places = part.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()
        left -= len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (long) of each row of docs (doc_id, text).

    text_hash tells rows with the same doc_id but other texts apart. A null text has no words.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(t.as_py(), shingle_words) for t in batch.column("text").cast(pa.binary()))
            prints = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints)],
                ["doc_id", "text_hash", "fingerprint"])

    given = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(rows, f"doc_id {kind}, text_hash long, fingerprint long")


def walk(leaves: np.ndarray, node: np.ndarray, side: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves of one node pair that differ in at most budget bits, as positions in leaves.

    leaves are distinct within a node and sorted by (node, side, value). Side SELF marks a node
    that is joined with itself; otherwise its LEFT leaves are joined with its RIGHT ones.
    """
    starts = np.flatnonzero(np.r_[True, (np.diff(node) != 0) | (np.diff(side) != 0)][: len(leaves)])
    ends = np.r_[starts[1:], len(leaves)]
    a = np.flatnonzero(side[starts] != RIGHT)
    b = a + (side[starts[a]] == LEFT)
    a0, a1, b0, b1, differing = starts[a], ends[a], starts[b], ends[b], np.zeros(len(a), np.int8)
    for depth in range(BITS):
        ones = np.r_[0, np.cumsum((leaves >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)]
        # Leaves with a 0 come first: am and bm part the children of both nodes.
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        children = [(a0, am, b0, bm, differing), (am, a1, bm, b1, differing), (a0, am, bm, b1, differing + 1),
                    tuple(x[other] for x in (am, a1, b0, bm, differing + 1))]
        a0, a1, b0, b1, differing = (np.concatenate(x) for x in zip(*children))
        kept = (a0 < a1) & (b0 < b1) & (differing <= budget) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, differing = (x[kept] for x in (a0, a1, b0, b1, differing))
    return a0, b0


def spanning(links: np.ndarray, size: int) -> np.ndarray:
    """For each of size items, the smallest item that links connect it with."""
    root = np.arange(size)
    while len(links):
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        for side in (0, 1):
            np.minimum.at(root, root[links[:, side]], low)
        while (jump := root[root]).tobytes() != root.tobytes():
            root = jump
        links = links[root[links[:, 0]] != root[links[:, 1]]]
    return root


def _rotated(value, shift: int):
    """The 64 bits of a long column, turned left by shift."""
    return value if not shift else F.shiftleft(value, shift).bitwiseOR(F.shiftrightunsigned(value, BITS - shift))


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within max_bits of each other.

    Links are given up to connectivity: each task returns a spanning forest of the pairs that
    it finds, so a dense group of near copies yields about one link for each member.
    """
    tries, block = max_bits + 1, BITS // (max_bits + 1)
    turned = F.array(*(F.struct(F.lit(i).alias("trie"), _rotated(F.col("fingerprint"), i * block).alias("leaf"))
                       for i in range(tries)))
    leaves = (
        prints.select("fingerprint").distinct().select(F.explode(turned).alias("t")).select("t.*")
        .select("trie", "leaf", F.lit(SELF).alias("side"), F.lit(0).alias("used"),
                F.xxhash64("trie", F.shiftrightunsigned("leaf", BITS - block)).alias("node"))
    )
    done, depth = None, block
    while True:
        sizes = leaves.groupBy("node").agg(
            F.count("*").alias("n"), F.min("side").alias("low"), F.max("side").alias("high"))
        sizes = sizes.where((F.col("n") > 1) & ((F.col("low") == SELF) | (F.col("low") < F.col("high"))))
        sized = stored(leaves.join(sizes.select("node", "n"), "node"), "trie-leaves")
        last = depth + SPLIT_BITS > BITS
        ready = sized if last else sized.where(F.col("n") <= NODE_LEAVES)
        done = ready if done is None else done.unionByName(ready)
        large = sized.where(F.col("n") > NODE_LEAVES)
        if last or large.isEmpty():
            break
        leaves, depth = _child_pairs(large, depth, max_bits), depth + SPLIT_BITS

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_nodes(frames):
            values = part["leaf"].to_numpy().view(np.uint64)
            order = np.lexsort((values, part["side"], part["node"]))
            part, values = part.iloc[order], values[order]
            a, b = walk(values, part["node"].to_numpy(), part["side"].to_numpy(), max_bits)
            root = spanning(np.stack([a, b], 1), len(values))
            linked = np.flatnonzero(root != np.arange(len(root)))
            leaf, trie = part["leaf"].to_numpy(), part["trie"].to_numpy()
            yield pd.DataFrame({"trie": trie[linked], "a": leaf[root[linked]], "b": leaf[linked]})

    found = (done.select("node", "side", "trie", "leaf").repartition("node").sortWithinPartitions("node")
             .mapInPandas(join, "trie int, a long, b long"))
    back = lambda c: F.coalesce(*(F.when(F.col("trie") == i, _rotated(F.col(c), (BITS - i * block) % BITS))
                                  for i in range(tries)))
    return found.select(back("a").alias("a"), back("b").alias("b")).where("a != b").distinct()


def _child_pairs(large: DataFrame, depth: int, budget: int) -> DataFrame:
    """Leaves of large node pairs, dealt to the pairs of child nodes that stay within the budget."""
    child = F.shiftrightunsigned("leaf", BITS - depth - SPLIT_BITS).bitwiseAND((1 << SPLIT_BITS) - 1)
    flips = F.array(*(F.lit(x) for x in range(1 << SPLIT_BITS) if x.bit_count() <= budget))
    apart = large.select("*", child.alias("child"), F.explode(flips).alias("flip"))
    other, used = F.col("child").bitwiseXOR(F.col("flip")), F.col("used") + F.bit_count("flip")
    # A node joined with itself has pairs of equal children and pairs with the smaller one left.
    side = (F.when(F.col("side") != SELF, F.col("side")).when(F.col("flip") == 0, SELF)
            .when(F.col("child") < other, LEFT).otherwise(RIGHT))
    left, right = (F.when(side == RIGHT, a).otherwise(b) for a, b in ((other, F.col("child")), (F.col("child"), other)))
    return apart.where(used <= budget).select(
        "trie", "leaf", side.alias("side"), used.cast("int").alias("used"), F.xxhash64("node", left, right).alias("node"))


def _whole_nodes(frames: Iterator[pd.DataFrame], rows: int = NODE_LEAVES) -> Iterator[pd.DataFrame]:
    """Frames sorted by node, joined and cut so that no node lies in two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= rows:
            part = pd.concat(held)
            last = part["node"].to_numpy() == part["node"].iloc[-1]
            if not last.all():
                yield part[~last]
                part = part[last]
            held = [part]
    if held and sum(map(len, held)):
        yield pd.concat(held)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's fingerprint and component: doc_id, text_hash, fingerprint, component_id.

    Texts are linked if their fingerprints differ in at most max_bits bits. component_id is
    the smallest doc_id that a chain of links reaches, the row's own included; null only if all
    of them are null. Rows stay as they are, repeated ones too; an empty table gives no rows.
    Other columns of docs are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected(similar_fingerprints(prints, max_bits))
    named = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    groups = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = stored(named.join(groups, "root").select("fingerprint", "component_id"), "components")
    return prints.join(components, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """docs with one row of each group of near duplicates: that of the smallest doc_id.

    Of rows with the same doc_id, one with the smallest text hash stays. All columns are kept.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    # Rows without a doc_id have no component; each of their fingerprints is a group then.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("f")
    kept = groups.groupBy(*group).agg(first).select(
        F.col("f.doc_id").alias("_id"), F.col("f.text_hash").alias("_hash")).distinct()
    key = unused(docs, "text_hash")
    own = docs.withColumn(key, F.xxhash64("text"))
    same = own["doc_id"].eqNullSafe(kept["_id"]) & (own[key] == kept["_hash"])
    return own.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
