"""Metric profiles.

Two stream processors compute the same metrics with different settings.  The
``coarse`` profile is the micro-batch processor: 30 s windows for keyed
metrics, NSFW posts removed from mentions, distributions and words, a fold row
that is always present, and a message for every window.  The ``fine`` profile
is the record-at-a-time processor: 3 s windows everywhere, every post counted,
trimmed tokens, and messages only for windows that hold data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Profile:
    name: str
    keyed_window: int          # seconds, for mentions, distribution, words, NSFW
    rate_window: int           # seconds, for the post rate
    drop_nsfw: bool            # remove NSFW posts before mentions/distribution/words
    fold_label: str            # name of the row that folds one-post communities
    fold_always: bool          # fold row present in every window, even at 0
    bucket_prefix: str         # distribution label prefix
    min_word_len: int          # inclusive, UTF-16 code units
    max_word_len: int          # inclusive, UTF-16 code units
    trim_tokens: bool          # strip U+0000..U+0020 from every token
    min_word_count: int        # words seen fewer times in a window are dropped
    fill_empty: bool           # every window between first and last post gets a message
    quoted_rate: bool          # COUNT_STREAM numbers written as JSON strings
    list_key: str | None       # message key of list messages
    rate_key: str | None       # message key of COUNT_STREAM messages

    def with_(self, **changes) -> "Profile":
        return replace(self, **changes)


COARSE = Profile(
    name="coarse",
    keyed_window=30,
    rate_window=3,
    drop_nsfw=True,
    fold_label="__OTHERS__",
    fold_always=True,
    bucket_prefix="SR's with ",
    min_word_len=5,
    max_word_len=30,
    trim_tokens=False,
    min_word_count=2,
    fill_empty=True,
    quoted_rate=False,
    list_key=None,
    rate_key=None,
)

FINE = Profile(
    name="fine",
    keyed_window=3,
    rate_window=3,
    drop_nsfw=False,
    fold_label="__Others__",
    fold_always=False,
    bucket_prefix="R's with ",
    min_word_len=4,
    max_word_len=30,
    trim_tokens=True,
    min_word_count=2,
    fill_empty=False,
    quoted_rate=True,
    list_key="__data__",
    rate_key="stream",
)

PROFILES = {"coarse": COARSE, "fine": FINE}
