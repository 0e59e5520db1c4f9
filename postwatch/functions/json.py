"""JSON expressions over Spark's VARIANT type.

Values are parsed once with ``try_parse_json`` (null for text that is not
JSON) and inspected with ``schema_of_variant``, which tells an object from a
list, a string from a number and a boolean from the text "true".  Numbers
in the metric feed may be JSON integers or strings of decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# What follows a value in the list that it is parsed in.
_END = "end of value 5c1f0b7e9a"


def with_parsed(df: DataFrame, text: Column, name: str = "v") -> DataFrame:
    """Adds ``name``, the parsed ``text``, computed once per row.

    Columns derived from a parsed value are cheap, but a filter on them is
    pushed below the projection that parses, and the parse is then repeated
    for every reference in the predicate.  Producing the parsed value as the
    output of a one-element ``inline`` generator keeps it in one place:
    predicates on generator output stay above the generator.  Of a repeated
    key the last value counts; this sets ``spark.sql.variant.allowDuplicateKeys``
    in the session.

    The parser stops after the first complete value.  So the text is parsed as
    the first item of a list that has an end mark as its second one: text with
    anything but blanks after its value, or with several values, puts
    something else there.  The value is null then.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    once = lambda c: F.inline(F.array(F.struct(c.alias(name))))
    listed = df.select("*", once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))))
    v = F.col(name)
    whole = F.try_variant_get(v, "$[1]", "string") == F.lit(_END)
    return listed.select(*[f"`{c}`" for c in df.columns], once(F.when(whole, field(v, "$[0]"))))


def kind(v: Column) -> Column:
    """Upper-case type name of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, BOOLEAN, VOID..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(kind(v), F.lit("OBJECT")), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.startswith(kind(v), F.lit("ARRAY")), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` ($.a.b), null when absent."""
    return F.try_variant_get(v, path, "variant")


def as_string(v: Column) -> Column:
    """The text of a JSON string; null for any other kind."""
    return F.when(kind(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def as_integer(v: Column) -> Column:
    """A JSON integer or a string of decimal digits as a bigint; null otherwise."""
    k = kind(v)
    s = F.variant_get(v, "$", "string")
    return (
        F.when(k.isin(*INTEGER_TYPES), F.variant_get(v, "$", "bigint"))
        .when((k == F.lit("STRING")) & s.rlike("\\A[0-9]+\\z"), s.try_cast("bigint"))
    )


def canonical(v: Column) -> Column:
    """JSON text of a VARIANT with object keys in a fixed order (lists keep theirs)."""
    return F.to_json(v)
