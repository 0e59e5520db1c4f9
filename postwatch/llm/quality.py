"""Text quality learnt from good examples alone (positive-unlabelled learning).

Someone vouches for some texts; nobody has marked bad ones. A classifier is fitted to the
vouched texts and a sample of unmarked web text, of which an unknown share is good too. It
minimises the non-negative unbiased risk: the risk of calling everything in the web sample
bad, less the part of it that good texts cause. That part follows from the class prior, the
share of good texts in the web, which is estimated from the data first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.text import runs, slices, text_bytes, word_hashes

#: Vouched and unmarked texts that a model is fitted to, at most; which ones, a hash decides.
MAX_TRUSTED, MAX_UNLABELLED = 5_000, 15_000

#: Kinds of bytes: other marks, space, line end, a-z, A-Z, digit, sentence marks, !, symbols, beyond ASCII.
_MEMBERS = [b"", b" \t\r\x0b\x0c", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789",
            b".,;:?'\"()-", b"!", b"#*$%&|<>", bytes(range(128, 256))]
_KIND = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(_MEMBERS):
    _KIND[np.frombuffer(_bytes, np.uint8)] = _kind
_KINDS = len(_MEMBERS)
_LAGS = (1, 2, 3)
N_FEATURES = _KINDS**2 + len(_LAGS) + 2


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: shares of byte-kind pairs, repeated words, word length and count."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    if not len(data):
        return np.zeros((n, N_FEATURES), np.float32)
    kinds, size = _KIND[data], np.diff(bounds)
    pairs = kinds[:-1] * np.uint8(_KINDS) + kinds[1:]
    counts = np.stack([np.bincount(pairs[a : b - 1], minlength=_KINDS**2) for a, b in zip(bounds[:-1], bounds[1:])])
    starts, ends = runs((kinds != 1) & (kinds != 2))
    words, of = word_hashes(data, starts, ends), np.searchsorted(bounds, starts, side="right") - 1
    n_words = np.bincount(of, minlength=n)
    again = [np.bincount(of[k:][(words[k:] == words[:-k]) & (of[k:] == of[:-k])], minlength=n) / np.maximum(n_words, 1)
             for k in _LAGS]
    length = np.bincount(of, ends - starts, minlength=n) / np.maximum(n_words, 1)
    return np.column_stack([np.sqrt(counts / np.maximum(size - 1, 1)[:, None]), *again, np.log1p(length),
                            np.log1p(n_words)]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features; prior is the estimated share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return _sigmoid(_standard(rows, self.mean, self.scale) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.clip(x, -60, 60) / 2)


def _standard(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((rows - mean) / scale, -8, 8).astype(np.float64)


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in unlabelled rows, from scores that rank positives higher.

    Above any threshold lie at most the share of positives times the trusted rows' share. The
    tightest such bound is taken, with a margin for thresholds that few rows pass.
    """
    cuts = np.quantile(trusted, np.linspace(0, 0.95, 96))
    share = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    margin = np.sqrt(np.log(40) / 2) * (len(trusted) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((share(unlabelled) + margin) / share(trusted))
    return float(np.clip(share(unlabelled)[best] / share(trusted)[best], 0.02, 0.98))


def _fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600,
         rate: float = 0.03, decay: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative risk under prior, or without one tell the two sets apart."""
    w, m, v = (np.zeros(trusted.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        p, u = _sigmoid(trusted @ w), _sigmoid(unlabelled @ w)
        # Gradients of the mean logistic loss: trusted as good, trusted as bad, unlabelled as bad.
        good, bad, web = trusted.T @ (p - 1) / len(p), trusted.T @ p / len(p), unlabelled.T @ u / len(u)
        if prior is None:
            slope = good + web
        else:
            negative = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
            # Below zero the risk of bad texts is overfitted; a step back raises it again.
            slope = prior * good + web - prior * bad if negative >= 0 else prior * bad - web
        slope = slope + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def fit_quality(trusted: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a model to feature rows. Without rows on either side, every score is 0.5."""
    if not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, 0.5)
    mean, scale = trusted.mean(0), np.maximum(trusted.std(0), 0.01)
    p, u = (np.column_stack([_standard(x, mean, scale), np.ones(len(x))]) for x in (trusted, unlabelled))
    # The prior comes from rows that the model which ranks them hasn't seen.
    ranks = [(p[1 - i :: 2] @ w, u[1 - i :: 2] @ w) for i in (0, 1) if len(p) > 1 and len(u) > 1
             for w in [_fit(p[i::2], u[i::2], None, 200)]]
    prior = float(np.mean([class_prior(*x) for x in ranks])) if ranks else 0.5
    w = _fit(p, u, prior)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Feature rows of up to most texts of docs whose doc_id is in ids, chosen by hash."""
    chosen = ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x.tobytes() for x in features(part.column("text"))], pa.binary())],
                    ["doc_id", "row"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(rows_of, f"doc_id {kind}, row binary").orderBy("doc_id", "row").limit(most).toPandas()
    return np.frombuffer(b"".join(found["row"]), np.float32).reshape(-1, N_FEATURES)


def learn_quality(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Fit a model to docs (doc_id, text), of which those in trusted (doc_id) are known to be good.

    Samples of MAX_TRUSTED good and MAX_UNLABELLED unmarked texts are enough for its 100 or so weights.
    """
    return fit_quality(_sample(docs, trusted, MAX_TRUSTED), _sample(docs, docs, MAX_UNLABELLED))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each row of docs.

    Whole texts count. A null text scores as an empty one; repeated rows stay; other columns are ignored.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = pa.array(model.score(features(part.column("text"))))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), score], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")


def good_texts(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of docs, all columns kept, whose score is at least threshold."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.score(features(part.column("text"))) >= threshold))

    return docs.mapInArrow(good, docs.schema)
