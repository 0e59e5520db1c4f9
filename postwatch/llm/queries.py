"""Jobs over a folder of web text tables: each takes (spark, folder) and returns a DataFrame.

The folder holds documents (doc_id, text, lang, source), labels (doc_id, quality, toxic),
pages (page_id, url, html), benchmark (item_id, text) and embeddings (vec_id, embedding), each as
Parquet. Intermediate tables go to the folder of spark.checkpoint.dir.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm import (
    alignment, language, mixing, passages, products, quality, rules, secrets, simhash, toxicity, urls, warc, whitening,
)
from postwatch.llm.storage import new_folder

#: Scores from which a text counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """A fifth of the documents, whose labels no model learns from, so that scores can be checked on them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _decided(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A model that learns from the texts marked as good, and from unmarked ones."""
    return quality.learn_quality(docs, labels.where((F.col("quality") == 1) & ~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is; see quality.score_quality."""
    docs = read(spark, folder, "documents")
    return _decided(quality.score_quality(docs, quality_model(docs, read(spark, folder, "labels"))), GOOD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document's worst passage is; see toxicity.score_toxicity."""
    docs = read(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, folder, "labels").where(~held_out()))
    return _decided(toxicity.score_toxicity(docs, model), TOXIC)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back and summarise each record."""
    path = new_folder(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.record_summary(warc.read_archives(spark, path))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page, by a text model that the labelled documents give."""
    return language.identify_languages(read(spark, folder, "pages"), language.learn_languages(read(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that all sources give equally many tokens."""
    docs = read(spark, folder, "documents")
    return mixing.mixing_rates(docs, equal_targets(docs)).select("doc_id", "source", "rate", "copies")


def equal_targets(docs: DataFrame) -> dict[str, float]:
    """The same weight for every source; sources are few by nature."""
    return {row["source"]: 1.0 for row in docs.where("source is not null").select("source").distinct().collect()}


def url_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Whether each page may be used, by host rules and a list of blocked addresses (url)."""
    return urls.judge_urls(pages, URL_RULES, listed)


#: Host rules in use.
URL_RULES: Sequence[urls.Rule] = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents, with the verdicts of the base and the standard policy."""
    ledger = rules.rule_ledger(read(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rules.passes(rules.POLICIES["base"])).alias("base_failed"),
                         rules.passes(rules.POLICIES["standard"]).alias("kept"), "failed")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind and all spans."""
    return secrets.report(secrets.find_secrets(read(spark, folder, "documents")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where benchmark items occur in documents, slightly changed ones included."""
    return passages.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each document.

    tokenizers is the folder of both files; by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as b:
        files = a.read(), b.read()
    aligned = alignment.align_tokens(read(spark, folder, "documents"), *files)
    return alignment.alignment_summary(aligned, width=len(alignment.token_sizes(*files)[1]))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their four main directions, scaled to unit variance."""
    return whitening.whitened(read(spark, folder, "embeddings"), components=4)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner products."""
    return products.largest_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
