"""Toxic text, found by a small recurrent network that reads every part of it.

A text is cut into overlapping windows of words. Each word enters as a learnt vector of the
word itself and the mean vector of its character trigrams, so that unseen spellings count too.
A gated recurrent unit reads a window forwards, another backwards; attention weighs the
states, and their mean decides. A text is as toxic as its worst window.

Training needs only a label for each text: the loss is taken on the soft maximum over its
windows. All of it is numpy; scoring runs in Spark's tasks, many windows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.text import runs, slices, text_bytes, word_hashes

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 24, 12
#: Windows that the network reads side by side; their states stay in the processor's cache.
SIDE_BY_SIDE = 1024
#: Clean and toxic texts that a model is fitted to, at most; which ones, a hash decides.
MAX_TEXTS = (4_500, 1_500)
#: Characters of a text that a model learns from, at most; where they start in a longer text, a hash decides.
MAX_CHARACTERS = 50_000
#: Windows of one text that a training step reads, at most; each step draws anew.
STEP_WINDOWS = 48
#: Words with a vector of their own: the most frequent ones that occur in so many training texts.
MAX_WORDS, MIN_TEXTS = 20_000, 2
_TRIGRAMS, _WIDTH, _STATE = 1 << 11, 8, 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Windows:
    """The windows of some texts, over their distinct words.

    words: each distinct word's hash; trigrams: pairs of (distinct word, bucket);
    at: for each window its words, -1 after a short text's end; of: the text of each window.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        data = _LOWER[data]
        starts, ends = runs(_IN_WORD[data])
        self.words, first, at = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        begin, size = starts[first], ends[first] - starts[first]
        # A trigram for each byte of a word, with what stands around the word as a blank.
        which = np.repeat(np.arange(len(begin)), size)
        places = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
        blank = np.where(_IN_WORD[data], data, 32).astype(np.int64)
        around = (blank[places - 1] * (places > 0) * 65_599 + blank[places]) * 65_599 + blank[np.minimum(places + 1, len(data) - 1)]
        self.trigrams = which, (around * 0x9E3779B1 >> 13) % _TRIGRAMS
        self.sizes = np.maximum(size, 1)
        of_word = np.searchsorted(bounds, starts, side="right") - 1
        count = np.bincount(of_word, minlength=len(bounds) - 1)
        # The last window of a text ends with it.
        each = np.maximum(1, -(-(count - WINDOW) // STEP) + 1)
        self.of = np.repeat(np.arange(len(count)), each)
        k = np.arange(len(self.of)) - np.repeat(np.cumsum(each) - each, each)
        start = np.minimum(k * STEP, np.maximum(count[self.of] - WINDOW, 0))
        places = start[:, None] + np.arange(WINDOW)
        inside = places < count[self.of][:, None]
        places = np.where(inside, places + (np.cumsum(count) - count)[self.of][:, None], 0)
        self.at = np.where(inside, at[places], -1) if len(at) else np.full(places.shape, -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-np.maximum(x, -60))
    x += 1
    return np.reciprocal(x, out=x)


class ToxicityModel:
    """Bidirectional gated recurrent network with attention pooling.

    known: sorted hashes of the words with a vector of their own; all others share one.
    """

    def __init__(self, known: np.ndarray, seed: int = 7):
        self.known = known
        draw = np.random.default_rng(seed)
        near = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.p = {"words": near(len(known) + 1, _WIDTH, scale=0.1), "trigrams": near(_TRIGRAMS, _WIDTH, scale=0.1)}
        for way in "fb":
            self.p |= {f"w{way}": near(2 * _WIDTH, 3 * _STATE, scale=0.3), f"u{way}": near(_STATE, 3 * _STATE, scale=0.3),
                       f"c{way}": np.zeros(3 * _STATE, np.float32)}
        self.p |= {"attend": near(2 * _STATE, scale=0.3), "out": near(2 * _STATE, scale=0.3), "bias": np.zeros(1, np.float32)}

    def entries(self, x: Windows) -> np.ndarray:
        """Where each distinct word's vector lies; that of unknown words comes last."""
        found = np.searchsorted(self.known, x.words)
        same = np.r_[self.known, np.uint64(0)][found] == x.words
        return np.where(same & (found < len(self.known)), found, len(self.known))

    def inputs(self, x: Windows) -> np.ndarray:
        """A row for each distinct word, and one of zeros for places after a text's end."""
        which, bucket = x.trigrams
        sums = np.zeros((len(x.words), _WIDTH), np.float32)
        if len(which):
            firsts = np.flatnonzero(np.r_[True, which[1:] != which[:-1]])
            sums = np.add.reduceat(self.p["trigrams"][bucket], firsts)
        rows = np.concatenate([self.p["words"][self.entries(x)], sums / x.sizes[:, None].astype(np.float32)], 1)
        return np.concatenate([rows, np.zeros((1, 2 * _WIDTH), np.float32)])

    def forward(self, rows: np.ndarray, at: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """The logit of each window, and with keep what the gradient needs."""
        n, inside = len(at), (at >= 0).astype(np.float32)
        states, kept = np.empty((WINDOW, n, 2 * _STATE), np.float32), {}
        for way, side in (("f", slice(0, _STATE)), ("b", slice(_STATE, None))):
            given, u = rows @ self.p[f"w{way}"] + self.p[f"c{way}"], self.p[f"u{way}"]
            h = np.zeros((n, _STATE), np.float32)
            for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
                x, hu = given.take(at[:, t], 0, mode="wrap"), h @ u
                gates = _sigmoid(x[:, : 2 * _STATE] + hu[:, : 2 * _STATE])
                z, r = gates[:, :_STATE], gates[:, _STATE:]
                new = 2 * _sigmoid(2 * (x[:, 2 * _STATE :] + r * hu[:, 2 * _STATE :])) - 1
                after = h + inside[:, t, None] * (1 - z) * (new - h)
                if keep:
                    kept[way, t] = h, z, r, new, hu[:, 2 * _STATE :]
                states[t, :, side] = h = after
        scores = np.where(inside.T > 0, states @ self.p["attend"], -1e4)
        weights = np.exp(scores - scores.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tn,tnk->nk", weights, states)
        return pooled @ self.p["out"] + self.p["bias"][0], (states, weights, pooled, kept, inside)

    def gradient(self, x: Windows, at: np.ndarray, rows: np.ndarray, memory: tuple, slope: np.ndarray) -> dict:
        """Gradients of all parameters, given the loss's slope at each window's logit."""
        states, weights, pooled, kept, inside = memory
        g = {"bias": np.array([slope.sum()]), "out": pooled.T @ slope}
        d_pooled = slope[:, None] * self.p["out"]
        d_scores = weights * (np.einsum("tnk,nk->tn", states, d_pooled) - np.einsum("nk,nk->n", pooled, d_pooled))
        g["attend"] = np.einsum("tn,tnk->k", d_scores, states)
        d_states = weights[:, :, None] * d_pooled + d_scores[:, :, None] * self.p["attend"]
        d_rows = np.zeros_like(rows)
        places = at.T.ravel() % len(rows)
        order = np.argsort(places, kind="stable")
        words, firsts = np.unique(places[order], return_index=True)
        for way, side in (("f", slice(0, _STATE)), ("b", slice(_STATE, None))):
            u, d_h = self.p[f"u{way}"], np.zeros((len(at), _STATE), np.float32)
            g[f"u{way}"], steps = np.zeros_like(u), np.empty((WINDOW, len(at), 3 * _STATE), np.float32)
            for t in reversed(range(WINDOW)) if way == "f" else range(WINDOW):
                h, z, r, new, hu = kept[way, t]
                d_h = d_h + d_states[t, :, side]
                through = d_h * inside[:, t, None]
                d_new = through * (1 - z) * (1 - new**2)
                d_z = through * (h - new) * z * (1 - z)
                d_r = d_new * hu * r * (1 - r)
                steps[t] = np.concatenate([d_z, d_r, d_new], 1)
                d_hu = np.concatenate([d_z, d_r, d_new * r], 1)
                g[f"u{way}"] += h.T @ d_hu
                d_h = d_h - through * (1 - z) + d_hu @ u.T
            d_given = np.add.reduceat(steps.reshape(-1, 3 * _STATE)[order], firsts)
            g[f"w{way}"], g[f"c{way}"] = rows[words].T @ d_given, d_given.sum(0)
            d_rows[words] += d_given @ self.p[f"w{way}"].T
        (which, bucket), entries = x.trigrams, self.entries(x)
        each = d_rows[:-1, _WIDTH:] / x.sizes[:, None]
        g["words"] = np.stack([np.bincount(entries, d_rows[:-1, k], len(self.known) + 1) for k in range(_WIDTH)], 1)
        g["trigrams"] = np.stack([np.bincount(bucket, each[which, k], _TRIGRAMS) for k in range(_WIDTH)], 1)
        return g

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic: that of its worst window."""
        x = Windows(texts)
        rows = self.inputs(x)
        logits = np.concatenate([np.zeros(0), *(
            self.forward(rows, x.at[i : i + SIDE_BY_SIDE])[0] for i in range(0, len(x.at), SIDE_BY_SIDE))])
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, x.of, logits)
        return _sigmoid(worst)


def _vocabulary(texts: list[str]) -> np.ndarray:
    """Sorted hashes of the words that occur in most texts."""
    in_texts = [Windows(pa.array([t], pa.string())).words for t in texts]
    words, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *in_texts]), return_counts=True)
    often = np.lexsort((words, -count))[:MAX_WORDS]
    return np.sort(words[often[count[often] >= MIN_TEXTS]])


def fit_toxicity(texts: list[str], toxic: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01,
                 decay: float = 2e-3, forget: float = 0.3, seed: int = 7) -> ToxicityModel:
    """Fit a network to labelled texts. Without both classes, every score is the share of toxic texts.

    Steps draw both classes alike; the bias is set back to their true shares at the end. The input words that a step forgets at random keep the
    network from leaning on rare ones.
    """
    model, draw = ToxicityModel(_vocabulary(texts), seed), np.random.default_rng(seed)
    sides = [np.flatnonzero(toxic == k) for k in (0, 1)]
    if not all(map(len, sides)):
        model.p["out"][:] = 0
        model.p["bias"][:] = 0 if not len(toxic) else (20 if toxic[0] else -20)
        return model
    first = {k: np.zeros_like(v) for k, v in model.p.items()}
    second = {k: np.zeros_like(v) for k, v in model.p.items()}
    for step in range(1, steps + 1):
        drawn = np.concatenate([draw.choice(side, batch // 2) for side in sides])
        x = Windows(pa.array([texts[i] for i in drawn], pa.string()))
        order = draw.permutation(len(x.of))
        rank = np.empty(len(order), np.int64)  # a window's place among those of its text, in random order
        by_text = order[np.argsort(x.of[order], kind="stable")]
        counts = np.bincount(x.of, minlength=batch)
        rank[by_text] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        chosen = rank < STEP_WINDOWS
        at, of = x.at[chosen], x.of[chosen]
        at = np.where(draw.random(at.shape) < forget, len(x.words), at)
        rows = model.inputs(x)
        logits, memory = model.forward(rows, at, keep=True)
        top = np.full(len(drawn), -np.inf, np.float32)
        np.maximum.at(top, of, logits)
        share = np.exp(logits - top[of])
        total = np.bincount(of, share, len(drawn))
        error = (_sigmoid(top + np.log(total)) - toxic[drawn]) / len(drawn)
        slope = (error[of] * share / total[of]).astype(np.float32)
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in model.gradient(x, at, rows, memory, slope).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
            model.p[k] = (model.p[k] - pace * (move + decay * model.p[k])).astype(np.float32)
    model.p["bias"] += np.log(len(sides[1]) / len(sides[0]))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a network to docs (doc_id, text) with labels (doc_id, toxic: 0 or 1; others are ignored).

    Up to MAX_TEXTS texts of both classes are used, and MAX_CHARACTERS of each.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null").distinct()
    ranked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TEXTS[k]) for k in (0, 1)]
    chosen = F.broadcast(ranked[0].union(ranked[1]))
    spare = F.greatest(F.length("text") - MAX_CHARACTERS, F.lit(0))
    part = F.substring("text", (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int"), F.lit(MAX_CHARACTERS))
    found: pd.DataFrame = (docs.select("doc_id", part.alias("text")).join(chosen, "doc_id").select("doc_id", "toxic", "text")
                           .orderBy("doc_id", "toxic", "text").limit(sum(MAX_TEXTS)).toPandas())
    return fit_toxicity(found["text"].fillna("").tolist(), found["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of each row of docs.

    Whole texts count. A null text scores as an empty one; repeated rows stay; other columns are ignored.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = pa.array(model.score(part.column("text")).astype(np.float64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), score], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
