"""Text quality by a regularised quadratic discriminant over document statistics.

Each text is reduced to a few statistics (lengths, shares of kinds of
characters, repetition).  Each of the two labels gets a normal distribution whose
covariance is shrunk towards a multiple of the identity.  The score is the
probability of label 1 from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketspark.llm.words import BLOCK_BYTES, Words, mix, text_bytes

SHRINKAGE = 0.1
# Shares count this much ordinary text besides, so that a few words are not judged by chance.
PRIOR_WORDS, PRIOR_BYTES = 20, 120
FEATURES = [
    "words", "word_length", "upper", "digits", "non_ascii", "line_breaks", "commas_stops", "loud_marks",
    "other_marks", "distinct_words", "distinct_pairs", "repeats", "short_words",
]

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "non_ascii": bytes(range(128, 256)),
    "line_breaks": b"\n", "commas_stops": b",.;:'\"", "loud_marks": b"!?", "other_marks": b"|#*=+<>{}[]()/\\@_~^%$&-",
}


def _distinct_share(text_of: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """Distinct keys of each text as a share of its keys."""
    together = np.unique(mix(keys + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    count = np.bincount(text_of, minlength=texts)
    return (np.bincount(text_of[together], minlength=texts) + PRIOR_WORDS) / (count + PRIOR_WORDS)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null and empty texts have counts of zero."""
    words = Words(texts)
    n = len(words.bounds) - 1
    size, count = np.diff(words.bounds), np.diff(words.first)
    text_of, keys, length = words.text_of(), words.keys(fold=True), words.end - words.start
    of = {"words": np.log1p(count), "word_length": np.log((np.bincount(text_of, length, n) + 5 * PRIOR_WORDS) / (count + PRIOR_WORDS))}
    for name, members in _KINDS.items():
        kind = np.zeros(256, np.int64)
        kind[list(members)] = 1
        total = np.concatenate([[0], np.cumsum(kind[words.data])])[words.bounds]
        of[name] = np.sqrt(np.diff(total) / (size + PRIOR_BYTES))
    same = text_of[1:] == text_of[:-1]
    pairs, pair_text = mix(keys[1:] + mix(keys[:-1]))[same], text_of[1:][same]
    of["distinct_words"] = _distinct_share(text_of, keys, n)
    of["distinct_pairs"] = _distinct_share(pair_text, pairs, n)
    of["repeats"] = np.sqrt(np.bincount(pair_text, (keys[1:] == keys[:-1])[same], n) / (count + PRIOR_WORDS))
    of["short_words"] = (np.bincount(text_of, length <= 3, n) + PRIOR_WORDS / 2) / (count + PRIOR_WORDS)
    return np.stack([of[name] for name in FEATURES], 1)


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    _, bounds = text_bytes(texts)
    found, at = [np.zeros((0, len(FEATURES)))], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        found.append(statistics(texts.slice(at, to - at)))
        at = to
    flat = np.concatenate(found)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(FEATURES), flat.ravel())


@dataclass
class Discriminant:
    """Means and whitening matrices (from Cholesky factors) of both labels, and their log determinants."""

    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        log_odds = np.full(len(x), self.prior)
        for label, sign in ((1, 1), (0, -1)):
            distance = (((x - self.mean[label]) @ self.whiten[label].T) ** 2).sum(1)
            log_odds -= sign * (distance + self.log_det[label]) / 2
        return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def fit(rows: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit on all ``rows`` (``features``, ``label`` 0 or 1) from sums made by Spark.

    None if a label has fewer than two rows.
    """
    d = len(FEATURES)
    x = [F.col("features")[i] for i in range(d)]
    products = [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = rows.where("label in (0, 1)").groupBy("label")
    sums = {r[0]: r[1:] for r in rows.agg(F.count("*"), *map(F.sum, x), *products).collect()}
    if len(sums) < 2 or min(s[0] for s in sums.values()) < 2:
        return None
    mean, spread = [], []
    for label in (0, 1):
        n, first, second = sums[label][0], np.array(sums[label][1 : d + 1]), sums[label][d + 1 :]
        m = first / n
        square = np.zeros((d, d))
        square[np.triu_indices(d)] = second
        square = np.triu(square) + np.triu(square, 1).T
        mean.append(m)
        spread.append(square / n - np.outer(m, m))
    # Statistics on one scale, so that shrinking treats them alike.
    scale = np.sqrt(np.maximum(np.diag(spread[0] + spread[1]) / 2, 1e-6))
    whiten, log_det = [], []
    for s in spread:
        s = s / np.outer(scale, scale)
        s = (1 - shrinkage) * s + shrinkage * max(np.trace(s) / d, 1e-3) * np.eye(d)
        factor = np.linalg.cholesky(s)
        whiten.append(np.linalg.inv(factor) / scale)
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.array(mean), np.array(whiten), np.array(log_det), float(np.log(sums[1][0] / sums[0][0])))


def scorer(model: Discriminant | None) -> Callable[[Column], Column]:
    """A column function from ``features`` to the score; 1 for every text if nothing could be learned."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.ones(len(features)))
        return pa.array(model.score(features.flatten().to_numpy().reshape(-1, len(FEATURES))))

    return score
