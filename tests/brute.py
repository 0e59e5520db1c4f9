"""Plain-Python versions of the text rules, used as expectations in tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd

CTRL = "".join(chr(i) for i in range(0x21))
DELIMS = re.compile("[ \t:)@.,]")
WS = re.compile("[\t\n\x0b\x0c\r ]+")

ATOM = r'[^()<>@,;:\\".\[\] \x00-\x1f]+'
QUOTED = r'"(?:[^"\\\r]|\\.)*"'
LITERAL = r"\[(?:[^\[\]\\\r]|\\.)*\]"
EMAIL = re.compile(rf"(?:{ATOM}(?:\.{ATOM})*|{QUOTED})@(?:{ATOM}(?:\.{ATOM})*|{LITERAL})")
URL = re.compile(r"(?:https?|ftp|file)://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]")


def u16(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def pieces(text: str) -> list[str]:
    return DELIMS.split(text.lower().strip(CTRL))


def kept_tokens(text, trim: bool, lo: int, hi: int) -> list[tuple[int, str]]:
    if text is None:
        return []
    out = []
    for i, p in enumerate(pieces(text), start=1):
        w = p.strip(CTRL) if trim else p
        if lo <= u16(w) <= hi:
            out.append((i, w))
    return out


def read_posts(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "posts.parquet"))


def window_start(ts: pd.Timestamp, seconds: int) -> pd.Timestamp:
    us = ts.value // 1000
    start = (us // (seconds * 1_000_000)) * seconds * 1_000_000
    return pd.Timestamp(start * 1000).tz_localize(None).to_datetime64().astype("datetime64[us]")


def word_counts(folder: str, seconds: int, drop_nsfw: bool, trim: bool, lo: int, hi: int) -> list[tuple]:
    posts = read_posts(folder)
    c: Counter = Counter()
    for ts, nsfw, text in zip(posts.ts, posts.nsfw, posts.self_text):
        if drop_nsfw and nsfw:
            continue
        ws = window_start(ts, seconds)
        for _, w in kept_tokens(text, trim, lo, hi):
            c[(ws, w)] += 1
    us = seconds * 1_000_000
    return [
        (ws, ws + pd.Timedelta(microseconds=us).to_timedelta64(), w, n)
        for (ws, w), n in c.items()
        if n >= 2
    ]


def pattern_tokens(folder: str, pattern: re.Pattern) -> list[tuple]:
    posts = read_posts(folder)
    c: Counter = Counter()
    for pid, text in zip(posts.id, posts.self_text):
        if text is None:
            continue
        for tok in WS.split(text):
            if tok and pattern.fullmatch(tok):
                c[(pid, tok)] += 1
    return [(pid, tok, n) for (pid, tok), n in c.items()]
