"""Quality rules as a ledger: measure every text once, decide as often as you like.

Each rule is tried on each text a single time. The ledger keeps the measurements and a bit
mask of the rules that failed. A policy is a set of rules, so it is a mask too: applying one,
comparing versions and asking what a rule costs are bit operations on the ledger alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are split at ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in the windows whose repeats are counted.
WINDOW = 8

#: Rules by name: the SQL condition on the measurements that makes a text fail. The order gives the bits; add new ones at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "20 * n_symbols > word_chars",
    "repeated_lines": "3 * n_dup_lines > 2 * n_lines",
    "capitals": "10 * n_capitals > 4 * word_chars",
}
#: Versions of the rule set in use.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_words"),
    "standard": tuple(RULES),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words in windows that occur twice or more."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(at: Column) -> Column:
        # A window adds the words up to the next repeated one.
        new = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(ordered, i)["w"] == w["w"], F.lit(False))
        return F.transform(F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["p"])

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda w, p: F.struct(w.alias("w"), p.alias("p"))))
        at = _let(ordered, lambda o: F.array_sort(repeated(o)))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(at, covered))

    return _let(windows, count)


def _measure(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeat_words(words).cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
    return F.struct(
        _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words).alias("w"), _let(lines, of_lines).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """doc_id, the measurements and failed, a mask with a bit for each failed rule, of each row of docs.

    Whole texts (column text) count; a null text is an empty one. Repeated rows stay, other columns are ignored.
    """
    measured = docs.select("doc_id", F.explode(F.array(_measure(F.coalesce("text", F.lit(""))))).alias("m")).select(
        "doc_id", "m.w.*", "m.l.*", "m.n_symbols", "m.n_capitals")
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, failed in enumerate(rules.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failed", mask)


def policy_mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(rules).index(name) for name in set(policy))


def passes(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger's row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
             rules: Mapping[str, str] = RULES) -> DataFrame:
    """For each policy and rule in it: texts that fail the rule, and those that only this rule drops.

    Returns policy, rule, n_texts, n_failed and n_only. The ledger is reduced to its distinct masks first.
    """
    asked = ledger.sparkSession.createDataFrame(
        [(p, r, policy_mask(rs, rules), policy_mask([r], rules)) for p, rs in policies.items() for r in rs],
        "policy string, rule string, mask long, bit long")
    masks = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    # At most one row for each combination of rules, so every pair with a policy's rule is few.
    both = masks.withColumn("q", F.explode(F.array(*(F.struct(*map(F.lit, row)) for row in asked.collect())))).select(
        "failed", "n", *(F.col(f"q.col{i + 1}").alias(c) for i, c in enumerate(asked.columns)))
    count = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0))
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return both.groupBy("policy", "rule").agg(
        F.sum("n").alias("n_texts"), count(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count(hit == F.col("bit")).alias("n_only"))
