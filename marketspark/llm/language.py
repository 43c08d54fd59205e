"""Language of texts by a linear-chain conditional random field over their words.

Every word gets a score for each language from its character n-grams (those at
its edges are its affixes) and from the word itself as a lexicon entry.
Learned transitions tie neighbouring words together, so text that switches
language is labelled word by word, by forward-backward.  A text's language is
the one with the largest expected share of its words.

These shares only compare the learned languages: a text in another language can
have a high one.  ``familiarity`` tells such texts by their runs of letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.words import Words, distinct, spread_runs, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 16  # weights for each language
BLOCK = 1 << 20  # text bytes labelled at once
CHAIN = 128  # words labelled together; longer texts are several chains
SAMPLE_TEXTS = 600  # training spans of each language, at most about twice as many
SPAN = 30  # words of a training span
STEPS = 60
# A run of letters is familiar if this share of a language's training spans has it, and two of them if there
# are 20 or more: a few wrongly labelled texts do not make their language a learned one.
COMMON = 0.01
# Texts in a learned language, short ones too, are far above this; texts in another script are near 0.
MIN_FAMILIARITY = 0.5
WORDS_AT_ONCE = 10_000  # distinct words whose features are held at once
CELLS = 1 << 22  # chains x places x languages that training holds at once


@dataclass
class Tagger:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    moves: np.ndarray  # languages x languages
    familiar: np.ndarray  # runs of three letter bytes


def word_features(words: Words, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets of all features, where each word's begin) of the words at positions ``at``."""
    size = words.end[at] - words.start[at] + 2
    first = np.cumsum(size) - size
    data = np.zeros(int(size.sum()) + 3, np.uint32)
    inner = spread_runs(first + 1, size - 2)
    data[inner] = words.data[spread_runs(words.start[at], size - 2)]
    data[first], data[first + size - 1] = 1, 2
    left = spread_runs(np.zeros(len(size), np.int64), size)
    left = np.repeat(size, size) - left  # bytes up to the word's end
    gram, found = np.zeros(len(left), np.uint32), np.empty((len(left), 5), np.int64)
    for n in range(4):
        gram = gram | data[n : n + len(left)] << np.uint32(8 * n)
        hashed = (gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(16)
        found[:, n] = np.where(left > n, hashed, BUCKETS)
    found[:, 4] = BUCKETS
    found[first, 4] = (keys[at] >> np.uint64(48)).astype(np.int64)
    return found.ravel(), first * 5


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(three neighbouring bytes of letters as a number, index of the text) for all such runs."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 128)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(letter[:-2] & letter[1:-1] & letter[2:] & (text_of[:-2] == text_of[2:]))
    wide = data.astype(np.uint32)
    return wide[at] | wide[at + 1] << np.uint32(8) | wide[at + 2] << np.uint32(16), text_of[at]


def _scores(buckets: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    padded = np.vstack([weights, np.zeros((1, weights.shape[1]), weights.dtype)])
    return np.add.reduceat(padded[buckets], first, axis=0)


def forward_backward(
    scores: np.ndarray, length: np.ndarray, moves: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """(probability of each label at each place, expected moves) of chains padded to the same length.

    ``scores`` has chains x places x labels; places from ``length`` on are padding.
    The moves are summed over all chains with ``count_moves``, else None.
    """
    chains, places, labels = scores.shape
    emit = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, places):
        now = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(places - 2, -1, -1):
        now = (back[:, t + 1] * emit[:, t + 1]) @ step.T
        back[:, t] = np.where((length > t + 1)[:, None], now / now.sum(1, keepdims=True), 1)
    label = ahead * back
    label /= label.sum(2, keepdims=True)
    if not count_moves:
        return label, None
    before, after = ahead[:, :-1].reshape(-1, labels), (back * emit)[:, 1:].reshape(-1, labels)
    inside = (np.arange(1, places) < length[:, None]).ravel()
    share = inside / ((before @ step) * after).sum(1)
    return label, step * (before.T @ (after * share[:, None]))


def train(spans: list[tuple[str, str]], steps: int = STEPS, seed: int = 7) -> Tagger | None:
    """Fit on (language, text) spans; two spans at a time make a chain, so moves between languages are seen."""
    languages = sorted({name for name, _ in spans})
    if not languages:
        return None
    order = np.random.default_rng(seed).permutation(len(spans))
    texts = pc.utf8_lower(pa.array([spans[i][1] for i in order], pa.string()))
    label = np.array([languages.index(spans[i][0]) for i in order])
    words = Words(texts)
    text_of = words.text_of()
    if not len(words):
        return None
    keys = words.keys()
    codes, at = distinct(keys)
    buckets, first = word_features(words, keys, at)
    chain_of = text_of // 2
    length = np.bincount(chain_of)
    start = np.cumsum(length) - length
    place = np.arange(len(words)) - start[chain_of]
    k, places = len(languages), int(length.max())
    at_once = max(1, CELLS // (k * places))
    truth = label[text_of]
    seen = np.zeros((k, k))
    joined = chain_of[1:] == chain_of[:-1]
    np.add.at(seen, (truth[:-1][joined], truth[1:][joined]), 1)
    weights, moves = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k))
    slope = np.zeros((len(at), k))
    owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(buckets)))
    real = buckets < BUCKETS
    buckets_real, owner = buckets[real], owner[real]
    memory = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    for turn in range(1, steps + 1):
        word_scores = _scores(buckets, first, weights)
        slope[:], moved = 0, np.zeros((k, k))
        for low in range(0, len(length), at_once):
            some = slice(start[low], start[low] + length[low : low + at_once].sum())
            spot = chain_of[some] - low, place[some]
            scores = np.zeros((len(length[low : low + at_once]), places, k))
            scores[spot] = word_scores[codes[some]]
            expected, part = forward_backward(scores, length[low : low + at_once], moves, count_moves=True)
            moved += part
            error = -expected[spot]
            error[np.arange(len(error)), truth[some]] += 1
            for j in range(k):
                slope[:, j] += np.bincount(codes[some], error[:, j], len(at))
        up = np.stack([np.bincount(buckets_real, slope[owner, j], BUCKETS) for j in range(k)], 1) / len(words)
        for value, gradient, (m, v) in (
            (weights, up - 1e-5 * weights, memory[:2]), (moves, (seen - moved) / len(words) - 1e-5 * moves, memory[2:])
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            value += 0.05 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
    runs, run_text = letter_runs(texts)
    once = np.unique(runs.astype(np.int64) << 32 | run_text)
    runs, number = once >> 32, label[once & 0xFFFFFFFF]
    familiar = []
    for j, spans_of in enumerate(np.bincount(label, minlength=k)):
        found, having = np.unique(runs[number == j], return_counts=True)
        familiar.append(found[having >= max(COMMON * spans_of, min(2, spans_of / 10))])
    return Tagger(languages, weights, moves, np.unique(np.concatenate(familiar)))


def fit(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Tagger | None:
    """Learn from ``text`` and non-null ``lang`` of ``docs``; None if no row has both.

    Repeated texts count once; null languages and texts are left out.

    The driver gets one span of ``SPAN`` words from about ``sample_texts`` distinct
    texts of each language (twice that at most), chosen by hashes over all rows.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()
    if not counts:
        return None
    # A language's limit on the hash of a text lets about sample_texts of its texts through.
    limit = F.create_map(*(F.lit(x) for lang, n in counts for x in (lang, int(min(1, sample_texts / max(n, 1)) * (1 << 30)))))
    chosen = labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) < limit[F.col("lang")])
    words = F.split(F.trim("text"), r"\s+")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.size(words) - SPAN, F.lit(1))).cast("int") + 1
    spans = chosen.select("lang", F.array_join(F.slice(words, start, SPAN), " ").alias("span")).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("span"), "span"))
    spans = spans.withColumn("place", place).where(F.col("place") <= 2 * sample_texts)
    return train(sorted((r.lang, r.span) for r in spans.collect()))


def label_texts(model: Tagger, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(language number, expected share of its words) of each text; without words (0, 0)."""
    words = Words(pc.utf8_lower(texts))
    n = len(words.bounds) - 1
    if not len(words):
        return np.zeros(n, np.int64), np.zeros(n)
    keys = words.keys()
    codes, at = distinct(keys)
    parts = np.split(at, range(WORDS_AT_ONCE, len(at), WORDS_AT_ONCE))
    scores = np.concatenate([_scores(*word_features(words, keys, part), model.weights) for part in parts])[codes]
    count = np.diff(words.first)
    chains = -(-count // CHAIN)
    number = spread_runs(np.zeros(n, np.int64), chains)
    length = np.minimum(CHAIN, np.repeat(count, chains) - number * CHAIN)
    start = np.repeat(words.first[:-1], chains) + number * CHAIN
    total = np.zeros((n, len(model.languages)))
    text_of = np.repeat(np.arange(n), chains)
    by_length = np.argsort(length, kind="stable")
    for some in np.array_split(by_length, max(1, len(by_length) // 1000)):  # chains of like length: little padding
        places = int(length[some].max())
        spot = np.minimum(np.arange(places), length[some][:, None] - 1)
        label, _ = forward_backward(scores[start[some][:, None] + spot], length[some], model.moves)
        label *= (np.arange(places) < length[some][:, None])[:, :, None]
        np.add.at(total, text_of[some], label.sum(1))
    return total.argmax(1), total.max(1) / np.maximum(count, 1)


def familiarity(model: Tagger, texts: pa.Array) -> np.ndarray:
    """The share of each text's runs of letters that the learned languages use; 1 without such a run."""
    known = np.zeros(1 << 24, bool)
    known[model.familiar] = True
    runs, text_of = letter_runs(texts)
    hits = np.bincount(text_of, known[runs], len(texts))
    return (hits + 1) / (np.bincount(text_of, minlength=len(texts)) + 1)


def labeller(model: Tagger | None) -> Callable[[Column], Column]:
    """A column function from a text to ``lang_pred``, ``score`` and ``familiar`` (both 0 to 1).

    Every text with a letter gets a learned language; null texts, texts without a
    letter, and all texts of a model that learned nothing are ``und`` with score 0.
    ``familiar`` is low for texts in none of the learned languages (see
    :func:`familiarity`); it is 1 where nothing was learned.
    """

    @F.arrow_udf("lang_pred string, score double, familiar double")
    def label(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        _, bounds = text_bytes(texts)
        known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (model is not None)
        number, score, familiar = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.ones(len(texts))
        at = 0 if model else len(texts)
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK, "right")) - 1)
            number[at:to], score[at:to] = label_texts(model, texts.slice(at, to - at))
            familiar[at:to] = familiarity(model, texts.slice(at, to - at))
            at = to
        names = [model.languages[i] if k else UNKNOWN for i, k in zip(number, known, strict=True)]
        columns = [pa.array(names, pa.string()), pa.array(np.where(known, np.clip(score, 0, 1), 0)), pa.array(familiar)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "familiar"])

    return label
