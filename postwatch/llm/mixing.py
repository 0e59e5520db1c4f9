"""Mix documents so that domains reach their target shares of the training tokens.

A document need not belong to one domain. Its provenance is a strong hint, and a classifier
says what its text looks like: words that one domain uses more than the others vote for it, and
a table of the labelled documents tells how far such a vote is to be believed. Together they give
the expected tokens of every domain in every document. Then each document gets a rate, how often
it is to be read, so that the domains' expected totals meet the targets as closely as possible
in the least-squares sense, with no rate below zero.

The rates are found by projected gradient steps. Documents with equal memberships have equal
rates all along, so the steps run on one row for each distinct membership.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.llm.storage import own_columns, stored, unused

#: How far a document's own domain label is believed before its text is read.
TRUST = 0.9
#: Words are counted by hash, in so many buckets.
BUCKETS = 1 << 13
#: A word votes for a domain that surely uses it so many times as often as domains do on average.
LEANING = 1.25
#: The steps end when the totals miss the targets by less than CLOSE of all tokens, or when a step
#: brings them closer by less than GAIN of what is missing, as where no rates can meet the targets.
CLOSE, GAIN = 1e-4, 0.01

_BANDS = ("b_length", "b_votes")


def _words(text: Column) -> Column:
    """The words of a text for its classifier: what stands between two blanks."""
    return F.split(F.lower(text), " ")


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def _mark(place: int) -> str:
    """The letter that stands for a vote for the domain at this place."""
    return chr(0x100 + place)


def _voters(docs: DataFrame, own: str, domains: list[str]) -> tuple[list[str], list[float]]:
    """For each bucket of words the mark of the domain it votes for, or nothing, and each domain's share of all votes."""
    words = docs.where(F.col(own) != "").select(own, F.explode_outer(_words(F.col("text"))).alias("word"))
    counts = stored(words.groupBy(own, _bucket(F.col("word")).alias("bucket")).agg(F.count("*").alias("n")), "domain-words")
    sizes = counts.groupBy(own).agg(F.sum("n").alias("size"))
    # Two deviations less than counted, so that chance gives rare words no vote.
    sure = F.greatest(F.col("n") - 2 * F.sqrt("n"), F.lit(0.0)) / F.col("size")
    found = counts.join(sizes, own).groupBy("bucket").agg(
        F.max(F.struct(sure.alias("sure"), F.col(own).alias("domain"))).alias("top"),
        F.sum(F.col("n") / F.col("size")).alias("shares"), F.sum("n").alias("n"))
    marks, votes = [""] * BUCKETS, [0] * len(domains)
    for row in found.where(F.col("top.sure") > LEANING / len(domains) * F.col("shares")).collect():  # BUCKETS rows at most
        place = domains.index(row["top"]["domain"])
        marks[row["bucket"]] = _mark(place)
        votes[place] += row["n"]
    return marks, [v / max(sum(votes), 1) for v in votes]


def _winner(text: Column, marks: list[str], usual: list[float]) -> Column:
    """The place of the domain that gets most votes, measured by what it usually gets; -1 without votes."""
    table = F.split(F.lit(" ".join(marks)), " ")
    ballots = F.array_join(F.transform(_words(text), lambda w: F.get(table, _bucket(w))), "")
    options = F.array(*(F.struct(F.lit(_mark(i)).alias("mark"), F.lit(u).alias("usual"), F.lit(i).alias("place"))
                        for i, u in enumerate(usual) if u))
    if not any(usual):
        return F.lit(-1)

    def count(cast: Column) -> Column:
        votes = lambda o: (F.length(cast) - F.length(F.replace(cast, o["mark"], F.lit("")))) / o["usual"]
        best = F.array_max(F.transform(options, lambda o: F.struct(votes(o).alias("votes"), o["place"].alias("place"))))
        return F.when(F.length(cast) > 0, best["place"]).otherwise(-1)

    # Bound to a lambda, the ballots are made once and not again for each domain.
    return F.get(F.transform(F.array(ballots), count), F.lit(0))


def _banded(docs: DataFrame, domain: str, domains: list[str], names: Mapping[str, str]) -> DataFrame:
    """docs with token count, own domain ("" if not in domains), and the traits of the text: length and the domain it votes for."""
    text = F.coalesce("text", F.lit(""))
    own = F.when(F.col(domain).isin(domains), F.col(domain)).otherwise(F.lit(""))
    marks, usual = _voters(docs.select(own.alias("own"), text.alias("text")), "own", domains)
    out = docs.withColumns({names["tokens"]: F.regexp_count(text, F.lit(r"\S+")).cast("long"), names["own"]: own})
    return out.withColumns({names["b_length"]: F.floor(F.log2(F.length(text) + 1)).cast("int"),
                            names["b_votes"]: _winner(text, marks, usual)})


def mixing_rates(docs: DataFrame, targets: Mapping[str, float], domain: str = "source") -> DataFrame:
    """docs with the columns rate (double) and copies (long), how often each row is to be read.

    targets gives the share of tokens for each domain, the values of column domain; they are scaled
    to sum to 1 and to the number of tokens in docs. Other and null domains are judged by
    their text alone. copies is rate, rounded up or down by a hash of the row, so that the
    totals hold. Every row stays, with 0 copies where it is to be left out. Columns of docs
    that are called rate or copies are replaced; an empty table stays empty. Without targets,
    each row is to be read once.
    """
    docs = docs.drop("rate", "copies")
    if not targets:
        return docs.withColumns({"rate": F.lit(1.0), "copies": F.lit(1).cast("long")})
    names = {c: unused(docs, c) for c in ("tokens", "own", *_BANDS)}
    cell = [names["own"], *(names[b] for b in _BANDS)]
    domains, own = sorted(targets), names["own"]
    banded = _banded(docs, domain, domains, names)
    # One row for each domain, length and vote: at most some thirty times the square of the number of domains.
    cells = stored(banded.groupBy(*cell).agg(F.count("*").alias("n"), F.sum(names["tokens"]).alias("t")), "mixing-cells")
    rates = _solve(cells, own, [names[b] for b in _BANDS], domains, targets)
    # Every row has its cell. An outer join doesn't look for nulls first, which would read each text twice.
    with_rate = banded.join(F.broadcast(rates), cell, "left")
    chance = F.pmod(F.xxhash64("text", *([F.col("doc_id")] if "doc_id" in docs.columns else [])), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return with_rate.select(*own_columns(docs), "rate", copies.cast("long").alias("copies"))


def _solve(cells: DataFrame, own: str, bands: list[str], domains: list[str], targets: Mapping[str, float]) -> DataFrame:
    """The rate of each cell."""
    # The classifier: how often documents of each labelled domain have each trait.
    labelled = cells.where(F.col(own) != "")
    of = lambda d: F.sum(F.when(F.col(own) == d, F.col("n")).otherwise(0))
    sizes = labelled.agg(*(of(d) for d in domains)).first() if domains else []
    sizes = [s or 0 for s in sizes]
    scored = cells
    for i, band in enumerate(bands):
        share = F.sum("n") / max(sum(sizes), 1)
        table = labelled.groupBy(band).agg(F.array(*(of(d) for d in domains)).alias(f"_n{i}"), share.alias(f"_all{i}"))
        scored = scored.join(table, band, "left")
    counts = F.array(*(F.lit(float(s)) for s in sizes))
    logs = F.transform(counts, lambda s: F.lit(0.0))
    for i in range(len(bands)):
        # Small domains lean on the shares of all documents; a trait without labelled documents says nothing.
        seen = F.zip_with(f"_n{i}", counts, lambda c, s: F.log((c + 8 * F.col(f"_all{i}")) / (s + 8)))
        logs = F.zip_with(logs, F.coalesce(seen, F.transform(counts, lambda s: F.lit(0.0))), lambda a, b: a + b)
    # Before its text is read, a document is of its own domain by TRUST, and else of any by their sizes.
    place = F.array_position(F.array(*map(F.lit, domains)), F.col(own)) - 1
    usual = F.transform(counts, lambda s: (s + 1) / (sum(sizes) + len(domains)))
    before = F.transform(usual, lambda u, i: F.when(F.col(own) == "", u).otherwise((1 - TRUST) * u + F.when(i == place, TRUST).otherwise(0.0)))
    scored = scored.withColumn("_logs", logs)
    scored = scored.withColumn("_w", F.zip_with("_logs", before, lambda v, b: F.exp(v - F.array_max("_logs")) * b))
    scored = scored.withColumn("_s", F.aggregate("_w", F.lit(0.0), lambda a, b: a + b))
    member = F.transform("_w", lambda w: w / F.col("_s"))
    cells = stored(scored.select(own, *bands, F.col("t").cast("double").alias("t"), member.alias("p")), "memberships")

    def sums(value: Column, power: int = 1) -> list[float]:
        row = cells.agg(*(F.sum(value * F.get("p", F.lit(i)) ** power) for i in range(len(domains)))).first()
        return [x or 0.0 for x in row]

    have = sums(F.col("t"))
    square = [s or 1.0 for s in sums(F.col("t"), 2)]
    wanted = [max(targets[d], 0) / (sum(max(t, 0) for t in targets.values()) or 1) * sum(have) for d in domains]
    # Each domain's equation is scaled by its own size, which makes all directions about equally steep.
    pace = 1 / max([1.0, *(h / s for h, s in zip(have, square) if s)])
    steps: list[list[float]] = []

    def rate() -> Column:
        # Replaying the steps on a membership gives its rate; nothing is kept between steps.
        if not steps:
            return F.lit(1.0)
        past = F.array(*(F.array(*map(F.lit, s)) for s in steps))
        return F.aggregate(past, F.lit(1.0), lambda r, s: F.greatest(
            F.lit(0.0), r + F.aggregate(F.zip_with("p", s, lambda p, v: p * v), F.lit(0.0), lambda a, b: a + b)))

    before = math.inf
    while True:
        misses = [w - h for w, h in zip(wanted, sums(F.col("t") * rate()))]
        miss = math.hypot(*misses)
        if sum(map(abs, misses)) <= CLOSE * sum(have) or miss > before * (1 - GAIN):
            break
        before = miss
        steps.append([pace * m / s if s else 0.0 for m, s in zip(misses, square)])
    return cells.select(own, *bands, rate().alias("rate"))
