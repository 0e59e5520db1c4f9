"""The language of web pages, from their text and from where and how they are published.

Four kinds of evidence are combined by Bayes' rule: how likely each language makes the text,
what the markup declares, the address suffix, and which languages the site has. The last two
form one prior: the counts of a host are smoothed with those of its domain, these with those of
the suffix, and these with all pages. So a large site speaks for itself, and a new
one is judged by its surroundings. A page never counts as evidence for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import stored
from postwatch.llm.text import slices, text_bytes
from postwatch.llm.urls import host_of

#: Labelled texts of each language that the text model is fitted to, at most; which ones, a hash decides.
MAX_TEXTS = 400
#: Neighbouring trigrams tell the same thing again: a text weighs as much as so many independent ones at most.
TEXT_WEIGHT = 30.0
#: Pages that a wider level counts for against a level's own.
PRIOR_PAGES = 5.0
_BUCKETS = 1 << 13


def _trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each bucket of byte trigrams occurs."""
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    data[data < 65] = 32
    codes = (data[:-2] * 65_599 + data[1:-1]) * 65_599 + data[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.bincount(codes[a : max(a, b - 2)], minlength=_BUCKETS)


@dataclass(frozen=True)
class TextLanguages:
    """languages, and for each the log probability of every trigram bucket."""

    languages: list[str]
    logs: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """For each text, the weighed log likelihood under each language, 0 for the best."""
        rows = np.zeros((len(texts), len(self.languages)))
        for i, counts in enumerate(_trigrams(texts)):
            used = np.flatnonzero(counts)
            if len(used):
                total = counts[used].sum()
                rows[i] = counts[used] @ self.logs[used] / total * min(total, TEXT_WEIGHT)
        return rows - rows.max(1, keepdims=True)


def learn_languages(labelled: DataFrame) -> TextLanguages:
    """Fit the text model to labelled (doc_id, text, lang). Rows without a language are ignored."""
    known = labelled.where("lang is not null and doc_id is not null and text is not null")
    chosen = known.select("lang", "doc_id", F.pmod(F.hash("doc_id"), F.lit(64)).alias("slice")).distinct()
    for group in (["lang", "slice"], ["lang"]):  # slices first, so that no task ranks all texts of a frequent language
        first = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(first)).where(F.col("n") <= MAX_TEXTS).drop("n")
    texts = known.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[str, np.ndarray] = {}
            for part in slices(batch):
                for lang, trigrams in zip(part.column("lang").to_pylist(), _trigrams(part.column("text"))):
                    total[lang] = total.get(lang, 0) + trigrams
            for lang, trigrams in total.items():
                used = np.flatnonzero(trigrams)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(trigrams[used])], ["lang", "bucket", "n"])

    counts = texts.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(set(counts["lang"]))
    sums = np.full((_BUCKETS, len(langs)), 0.5)
    np.add.at(sums, (counts["bucket"].to_numpy(np.int64), np.searchsorted(langs, counts["lang"]) if langs else []), counts["n"].to_numpy(np.int64))
    return TextLanguages(langs, np.log(sums / sums.sum(0)))


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags. One that isn't closed goes on to the page's end."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>", " ")


def declared_language(html: Column) -> Column:
    """The language code in the html tag; null if there is none."""
    code = F.lower(F.regexp_extract(html, r"(?is)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    return F.when(code != "", code)


def _normal(values: Column) -> Column:
    """Log weights as probabilities."""
    powers = F.transform(values, lambda v: F.exp(v - F.array_max(values)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, model: TextLanguages) -> DataFrame:
    """page_id, lang, probability, text_lang and declared of each row of pages (page_id, url, html).

    lang is the likeliest language of the model; text_lang that by the text alone, null for pages
    without text. Null columns are no evidence. Repeated rows stay; other columns are ignored. With
    a model without languages, lang is null.
    """
    n, names = len(model.languages), F.array(*map(F.lit, model.languages)).cast("array<string>")
    host = host_of(F.col("url"))
    given = pages.select(
        "page_id", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"), declared_language(F.col("html")).alias("declared"),
        visible_text(F.coalesce("html", F.lit(""))).alias("text"))
    if not n:
        return given.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"), "declared")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                logs = pa.array(model.likelihoods(part.column("text")).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], logs], [*part.schema.names[:-1], "logs"])

    kind = pages.schema["page_id"].dataType.simpleString()
    read_pages = given.mapInArrow(read, f"page_id {kind}, host string, domain string, suffix string, declared string, logs array<double>")
    # What the text says of a page is its vote in all counts.
    votes = stored(read_pages.select("*", _normal(F.col("logs")).alias("vote")), "language-votes")

    def counts(*keys: str) -> DataFrame:
        sums = F.array(*(F.sum(F.get("vote", F.lit(i))) for i in range(n)))
        return votes.groupBy(*keys).agg(sums.alias("_".join(["n", *keys])))

    fused = votes
    for key in ("host", "domain", "suffix", "declared"):
        fused = fused.join(counts(key), key, "left")
    everything = [s or 0.0 for s in counts().first()[0]]
    total = F.array(*map(F.lit, everything))
    prior = F.transform(total, lambda c: (c + 1) / (sum(everything) + n))

    def smoothed(level: str, wider: Column) -> Column:
        others = F.zip_with(f"n_{level}", "vote", lambda c, v: F.greatest(c - v, F.lit(0.0)))
        size = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(others, wider, lambda c, w: (c + PRIOR_PAGES * w) / (size + PRIOR_PAGES))

    for level, wider in (("suffix", prior), ("domain", F.col("p_suffix")), ("host", F.col("p_domain"))):
        fused = fused.withColumn(f"p_{level}", smoothed(level, wider))
    # How often pages of each language declare this code, again without the page itself.
    says = F.zip_with(F.zip_with("n_declared", "vote", lambda c, v: F.greatest(c - v, F.lit(0.0))), total,
                      lambda c, t: F.log((c + 0.5) / (t + 0.5 * (n + 1))))
    none = F.array(*[F.lit(0.0)] * n)
    logs = F.zip_with(F.zip_with("logs", "p_host", lambda a, p: a + F.log(p)), F.coalesce(says, none), lambda a, b: a + b)
    scored = fused.withColumn("all", logs).withColumn("chances", _normal(F.col("all")))
    best = lambda c: F.get(names, F.array_position(c, F.array_max(c)).cast("int") - 1)
    told = F.array_min("logs") < 0
    return scored.select("page_id", best(F.col("chances")).alias("lang"), F.array_max("chances").alias("probability"),
                         F.when(told, best(F.col("logs"))).alias("text_lang"), "declared")
