"""Address filters: rules for hosts and paths, and a list of single addresses.

The list may be long. Its addresses are hashed into a blocked Bloom filter of bounded size,
which every task holds. Most addresses are not listed, and the filter says so at once. Those
that it lets pass are joined with the list itself, so its false hits have no effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is 8 words of 32 bits, and an address sets a bit in each word of one block.
WORDS = 8
#: Blocks of the filter at most (4 MB). A longer list makes it less selective, not wrong.
MAX_BLOCKS = 1 << 17
_SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint64)


@dataclass(frozen=True)
class Rule:
    """Block or allow a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first :// up to the path, query or fragment, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for addresses that lead to the same page: no scheme, www., fragment, tracking field or last slash.

    An address without a scheme begins with its host.
    """
    url = F.when(F.contains(url, F.lit("://")), url).otherwise(F.concat(F.lit("://"), F.regexp_replace(url, "^/+", "")))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    fields = F.array_sort(F.filter(F.split(query, "&"), lambda f: (f != "") & ~f.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)")))
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    address = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(F.size(fields) > 0, F.concat(address, F.lit("?"), F.array_join(fields, "&"))).otherwise(address)


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash the places of its 8 words in the filter, and the bit of each."""
    hashes = hashes.view(np.uint64)
    block = (hashes >> np.uint64(32)) % np.uint64(blocks)
    low = hashes & np.uint64(0xFFFFFFFF)
    bits = (low[:, None] * _SALTS & np.uint64(0xFFFFFFFF)) >> np.uint64(27)
    return (block[:, None] * np.uint64(WORDS) + np.arange(WORDS, dtype=np.uint64)).astype(np.int64), bits.astype(np.uint32)


def bloom_filter(hashes: DataFrame) -> np.ndarray:
    """The filter of a table with one long column, built in its tasks and merged word by word."""
    column = hashes.columns[0]
    count = hashes.count()
    blocks = min(MAX_BLOCKS, 1 << max(0, (count * 16 // (32 * WORDS)).bit_length()))

    def part(frames):
        words = np.zeros(blocks * WORDS, np.uint32)
        for frame in frames:
            at, bits = _bits(frame[column].to_numpy(), blocks)
            np.bitwise_or.at(words, at, np.uint32(1) << bits)
        used = np.flatnonzero(words)
        yield pd.DataFrame({"at": used, "word": words[used].astype(np.int64)})

    merged = hashes.mapInPandas(part, "at long, word long").groupBy("at").agg(F.bit_or("word").alias("word")).toPandas()
    words = np.zeros(blocks * WORDS, np.uint32)
    words[merged["at"].to_numpy(np.int64)] = merged["word"].to_numpy(np.int64)
    return words


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and listed of each row of pages (page_id, url).

    The longest rule that fits decides. Without one, an address whose canonical form is among
    those of listed (url) is blocked, any other allowed. A null url has an empty host and path and is allowed.
    Repeated rows stay; other columns are ignored.
    """
    spark = pages.sparkSession
    keys = listed.where("url is not null").select(canonical(F.col("url")).alias("key")).where("key <> ''").distinct()
    words = spark.sparkContext.broadcast(bloom_filter(keys.select(F.xxhash64("key").alias("hash"))))

    @F.pandas_udf("boolean")
    def may_be_listed(hashes: pd.Series) -> pd.Series:
        at, bits = _bits(hashes.to_numpy(), len(words.value) // WORDS)
        return pd.Series((words.value[at] >> bits & 1).all(1))

    rule = F.lit(None).cast("string")
    blocked = F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, blocked = (F.when(fits, value).otherwise(old) for value, old in ((r.host + r.path, rule), (r.verdict == "block", blocked)))
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                        canonical(F.col("url")).alias("key"), F.col("url").isNotNull().alias("given"))
    rows = rows.select("*", rule.alias("rule"), blocked.alias("blocked"), may_be_listed(F.xxhash64("key")).alias("possible"))
    possible = F.col("possible") & F.col("given")
    hits = rows.where(possible).join(keys.withColumn("listed", F.lit(True)), "key", "left")
    judged = hits.unionByName(rows.where(~possible).withColumn("listed", F.lit(False)))
    listed_too = F.coalesce("listed", F.lit(False))
    return judged.select("page_id", "host", "path", "rule",
                         F.when(F.coalesce("blocked", listed_too), "block").otherwise("allow").alias("verdict"), listed_too.alias("listed"))
