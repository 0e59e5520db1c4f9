"""Credentials in text, also those that only their neighbours give away.

Some secrets name themselves: an assignment to a password, a cloud access key, a long hex
string. A bare token says nothing, and neither does a service address. But an access
identifier, a token and an address close together are a working login. So parts of these
kinds are joined by the intervals around them, and the weak ones are reported only if their
complements lie in the same scope. A password or a hex string can be the secret of a login too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.llm.storage import own_columns, stored, unused

#: Strong kinds: pattern, the group whose length counts, and its least length. Their order breaks ties.
KINDS: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: Text that can't match a strong kind is told by this faster pattern.
_ANY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"""
#: Parts that count only together. A login or an access key identifies an account.
PARTS: dict[str, str] = {
    "login": r"\b(?i:client_id|account_id|user_?name|login)\b[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}",
    "bare": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])",
    "endpoint": r"\b[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9._:@/-]+",
}
_IDENTIFIES = r"AKIA[A-Z0-9]{12}|\b(?i:client_id|account_id|user_?name|login)\b[\"']?\x20*[:=]"
#: Characters between two parts of one scope, at most.
SCOPE = 300

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Start and end of each match, from the lengths of the matches and of what lies between them."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["before"])
        end = start + F.length(m["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        longer = F.when(F.length(m["value"]) >= least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(F.coalesce(end, done["at"]).alias("at"), longer.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(found, none, add, lambda done: done["spans"])


def _label(spans: Column) -> Column:
    """Spans as text: kind:start:end, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, *PARTS]))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _linked(found: DataFrame) -> DataFrame:
    """The weak parts of each text whose complements lie within SCOPE characters of them."""
    part = (found.where(F.size("parts") > 0).dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "text_hash", F.explode(F.concat("parts", "strong")).alias("s")).select("doc_id", "text_hash", "s.*"))
    kinds = [*KINDS, *PARTS]
    of = lambda *names: part.where(F.col("kind").isin([kinds.index(n) for n in names]))
    # Intervals are joined by the stretches of SCOPE characters that they touch.
    step = lambda c: F.floor(c / SCOPE)

    def near(weak: DataFrame, other: DataFrame) -> DataFrame:
        w = weak.withColumn("stretch", F.explode(F.sequence(step(F.col("start") - SCOPE), step(F.col("end") + SCOPE))))
        o = other.withColumn("stretch", F.explode(F.sequence(step(F.col("start")), step(F.col("end")))))
        w, o = w.alias("w"), o.alias("o")
        same = (F.col("w.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("w.text_hash") == F.col("o.text_hash"))
                & (F.col("w.stretch") == F.col("o.stretch")) & (F.col("o.start") <= F.col("w.end") + SCOPE)
                & (F.col("o.end") >= F.col("w.start") - SCOPE))
        return w.join(o, same, "left_semi").drop("stretch").distinct()

    account = of("login", "access")
    # A token that ends inside a login or an access key is that part's own value, not a secret to it.
    ends = of("bare", "assign", "hex").withColumn("stretch", step(F.col("end"))).alias("w")
    whole = account.withColumn("stretch", F.explode(F.sequence(step(F.col("start")), step(F.col("end"))))).alias("o")
    own = (F.col("w.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("w.text_hash") == F.col("o.text_hash"))
           & (F.col("w.stretch") == F.col("o.stretch")) & (F.col("o.start") < F.col("w.end")) & (F.col("o.end") >= F.col("w.end")))
    secret = near(ends.join(whole, own, "left_anti").drop("stretch"), account)
    endpoint = near(near(of("endpoint"), account), secret)
    login = near(of("login"), secret)
    bare = secret.where(F.col("kind") == kinds.index("bare"))
    return bare.union(endpoint).union(login).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "kind", "end")).alias("weak"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, strong and weak of each row of docs (doc_id, text).

    strong and weak are arrays of spans (start, kind, end) in characters, end exclusive; kind
    counts through KINDS, then PARTS. A null text has none. Repeated rows stay; other columns are ignored.
    """
    text = F.col("text")
    none = F.array().cast(_SPANS)
    strong = F.concat(*(_spans(text, p, k, g, n) for k, (p, g, n) in enumerate(KINDS.values())))
    parts = F.concat(*(_spans(text, p, k + len(KINDS)) for k, p in enumerate(PARTS.values())))
    found = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.when(text.rlike(_ANY), strong).otherwise(none).alias("strong"),
        F.when(text.rlike(_IDENTIFIES), parts).otherwise(none).alias("parts")), "secrets")
    linked = stored(_linked(found), "linked-secrets").withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = found["doc_id"].eqNullSafe(linked["_id"]) & (found["text_hash"] == linked["_hash"])
    return found.join(linked, same, "left").select("doc_id", "text_hash", "strong", F.coalesce("weak", none).alias("weak"))


def report(found: DataFrame) -> DataFrame:
    """A line for each row of find_secrets: counts by strong kind, a digest of the strong spans, and all spans as text."""
    count = lambda k: F.size(F.filter("strong", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
                        F.sha2(_label(F.col("strong")), 256).alias("base_sha256"),
                        _label(F.concat("strong", "weak")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """docs with every secret in text replaced by mark.

    All rows and columns stay, whatever they are called; overlapping spans get one mark.
    """
    found = find_secrets(docs).select("doc_id", "text_hash", F.array_sort(F.concat("strong", "weak")).alias("spans"))
    found = stored(found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]), "redactions")
    spans, hashed, key, key_hash = (unused(docs, name) for name in ("spans", "text_hash", "found_id", "found_hash"))
    found = found.select(F.col("doc_id").alias(key), F.col("text_hash").alias(key_hash), F.col("spans").alias(spans))
    own = docs.withColumn(hashed, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (F.col(hashed) == F.col(key_hash))

    def cut(done: Column, s: Column) -> Column:
        between = F.substring("text", done["at"] + 1, s["start"] - done["at"])
        text = F.when(s["start"] >= done["at"], F.concat(done["text"], between, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), text.alias("text"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(clean)
    return own.join(found, same, "left").withColumn("text", text).select(own_columns(docs))
