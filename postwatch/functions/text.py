"""Text expressions: tokenizing, UTF-16 lengths and whole-token patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set Java's String.trim removes at both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# Word delimiters: space, tab, ':', ')', '@', '.' and ','.
WORD_DELIMITERS = "[ \t:)@.,]"

# Whitespace separating address and URL candidates: U+0009..U+000D and space.
WHITESPACE_RUN = "[\\t\\n\\u000B\\f\\r ]+"

# A whole-token e-mail address, local@domain.  An atom is one or more
# characters other than ( ) < > @ , ; : \ " . [ ] space and U+0000..U+001F;
# Repeats are possessive, so long tokens need no backtracking.
# The local part is dot-joined atoms or a quoted string, the domain is
# dot-joined atoms or a bracketed literal.
_ATOM = '[^()<>@,;:\\\\".\\[\\] \\x00-\\x1F]++'
_QUOTED = '"(?:[^"\\\\\\r]++|\\\\.)*+"'
_LITERAL = "\\[(?:[^\\[\\]\\\\\\r]++|\\\\.)*+\\]"
EMAIL_PATTERN = (
    f"\\A(?:{_ATOM}(?:\\.{_ATOM})*+|{_QUOTED})@(?:{_ATOM}(?:\\.{_ATOM})*+|{_LITERAL})\\z"
)

# A whole-token URL: lower-case http, https, ftp or file scheme, "://", then
# ASCII URL characters, the last of which is not one of ? ! : , . ;
URL_PATTERN = (
    "\\A(?:https?|ftp|file)://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]\\z"
)


def strip_control(c: Column) -> Column:
    """Strip characters U+0000..U+0020 from both ends."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count 2."""
    return F.when(
        F.octet_length(c) == F.char_length(c), F.char_length(c)
    ).otherwise(F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def word_pieces(text: Column) -> Column:
    """Lower-case (full Unicode mapping), strip U+0000..U+0020 at both ends, split at delimiters."""
    return F.split(strip_control(F.lower(text)), WORD_DELIMITERS, -1)


def kept_words(text: Column, trim: bool, min_len: int, max_len: int) -> Column:
    """Array of the pieces of ``text`` (stripped again when ``trim``) of ``min_len..max_len`` UTF-16 units.

    The strip and the length test run inside array lambdas, where each piece
    is bound once; as separate columns after an explode, the optimizer would
    push the length filter below the strip and repeat the strip for every
    reference.
    """
    pieces = word_pieces(text)
    if trim:
        pieces = F.transform(pieces, strip_control)
    return F.filter(pieces, lambda w: utf16_length(w).between(min_len, max_len))


def kept_words_with_position(text: Column, trim: bool, min_len: int, max_len: int) -> Column:
    """As ``kept_words``, as structs of ``position`` (1-based index among all pieces) and ``word``."""
    pieces = F.transform(
        word_pieces(text),
        lambda w, i: F.struct((i + 1).cast("int").alias("position"), (strip_control(w) if trim else w).alias("word")),
    )
    return F.filter(pieces, lambda p: utf16_length(p["word"]).between(min_len, max_len))


def whitespace_tokens(text: Column) -> Column:
    """Non-empty pieces of ``text`` between runs of ASCII whitespace."""
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda t: t != F.lit(""))
