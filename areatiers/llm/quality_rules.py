"""Quality rules: counting rules, then a calibrated hashed n-gram classifier.

The classifier is a logistic regression over the mean weight of a text's hashed words,
word pairs and character n-grams, so long and short texts are on one scale.  It is fitted
on a bounded sample of labelled rows and scored on whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areatiers.llm.calibration import calibrate
from areatiers.llm.tables import per_text, rows_where
from areatiers.llm.text import NEWLINE, SPACE, Texts, owners, segment_sums, sequence_hashes

# Fixed thresholds.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

BUCKETS = 1 << 17
CHAR_GRAMS = (2, 4)
# Texts whose features are held as arrays at a time while fitting.
FIT_TEXTS = 50


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text."""
    starts, ends, first = texts.words()
    b = texts.bytes
    word_chars = segment_sums((~SPACE[b] & ((b & 0xC0) != 0x80)).astype(np.int8), texts.offsets)
    n_symbols = segment_sums(SYMBOLS[b].astype(np.int8), texts.offsets)

    line_starts, line_ends, first_line = texts.spans(NEWLINE)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = texts.hashes(line_starts[with_word], line_ends[with_word])
    line_owner = owners(first_line)[with_word]
    fresh = np.unique(np.stack([line_owner.astype(np.uint64), lines]), axis=1)[0] if len(lines) else np.zeros(0)
    n = len(texts)
    n_dup_lines = np.bincount(line_owner, minlength=n) - np.bincount(fresh.astype(np.int64), minlength=n)

    return {"n_words": np.diff(first), "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": repeated_words(texts.hashes(starts, ends), first)}


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text inside windows of eight words that occur there twice or more."""
    covered = np.zeros(len(words) + 1, np.int64)
    windows, bounds = sequence_hashes(words, first, REPEAT_WINDOW)
    for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a < 2:
            continue
        own = windows[a:b]
        order = np.argsort(own)
        same = np.zeros(b - a + 1, bool)
        same[1:-1] = own[order][1:] == own[order][:-1]
        at = first[text] + order[same[1:] | same[:-1]]
        covered[at] += 1
        covered[at + REPEAT_WINDOW] -= 1
    return segment_sums((np.cumsum(covered)[:-1] > 0).astype(np.int8), first)


def base_failed(count: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or too much of it said twice."""
    return ((count["n_words"] < MIN_WORDS)
            | (100 * count["n_repeat_words"] > MAX_REPEAT_PERCENT * count["n_words"]))


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features, one kind after another: the buckets of all texts' features and each text's bounds."""
    starts, ends, first = texts.words()
    words = texts.hashes(starts, ends)
    pairs, pair_first = sequence_hashes(words, first, 2)
    again = np.zeros(len(words), bool)
    again[:-1] = words[1:] == words[:-1]
    again[first[1:][np.diff(first) > 0] - 1] = False
    # A word said twice in a row is one feature, whatever the word.
    place = np.arange(len(pairs)) + np.repeat(first[:-1] - pair_first[:-1], np.diff(pair_first))
    pairs = np.where(again[place], np.uint64(0), pairs)
    for h, f in ((words, first), (pairs, pair_first)):
        yield (h % np.uint64(BUCKETS)).astype(np.int64), f
    size = len(texts.bytes)
    for n in CHAR_GRAMS:
        gram = np.zeros(max(0, size - n + 1), np.uint32)
        for j in range(n):
            gram = (gram << np.uint32(8)) | texts.bytes[j:j + len(gram)]
        gram = ((gram * np.uint32(2654435761)) >> np.uint32(15)).astype(np.int64)
        # Grams that run on into the next text belong to the text they begin in, except
        # that a text's last n - 1 starts are dropped.
        ends_at = np.maximum(texts.offsets[1:] - (n - 1), texts.offsets[:-1])
        keep = np.ones(len(gram) + n, bool)
        for j in range(1, n):
            last = texts.offsets[1:] - j
            keep[last[last >= texts.offsets[:-1]]] = False
        yield gram[keep[:len(gram)]], np.concatenate([[0], np.cumsum(ends_at - texts.offsets[:-1])])


@dataclass
class QualityModel:
    """Weights by feature kind and bucket, with the calibration of their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def raw(self, texts: Texts) -> np.ndarray:
        total = np.zeros(len(texts))
        for weights, (buckets, first) in zip(self.weights, features(texts)):
            total += segment_sums(weights[buckets], first) / np.maximum(np.diff(first), 1)
        return total

    def probability(self, texts: Texts) -> np.ndarray:
        """The probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(texts) + self.offset, -30, 30)))


def fit(texts: list[str], label: np.ndarray, totals: tuple[int, int] | None = None, epochs: int = 60,
        rate: float = 1.0) -> QualityModel:
    """A model from labelled texts (1 good, 0 bad); without any, every text scores 0.5.

    Two thirds of the rows fit the weights, the rest calibrate them.  ``totals`` are the
    numbers of bad and good texts that these were sampled from.
    """
    kinds = 2 + len(CHAR_GRAMS)
    weights = np.zeros((kinds, BUCKETS))
    if not len(texts):
        return QualityModel(weights.astype(np.float32), 1.0, 0.0)
    label = np.asarray(label, np.float64)
    learn = np.arange(len(texts)) % 3 != 0 if len(texts) > 2 else np.ones(len(texts), bool)
    own = [t for t, use in zip(texts, learn) if use]
    found = [[] for _ in range(kinds)]
    for at in range(0, len(own), FIT_TEXTS):
        for kind, (buckets, first) in enumerate(features(Texts(pa.array(own[at:at + FIT_TEXTS], pa.string())))):
            keys, times = np.unique(owners(first) * BUCKETS + buckets, return_counts=True)
            text = keys // BUCKETS
            found[kind].append((text + at, keys % BUCKETS + kind * BUCKETS, times / np.diff(first)[text]))
    rows, columns, values = map(np.concatenate, zip(*[part for parts in found for part in parts]))
    del found
    # Each feature is scaled by its root mean square, or common ones would drown the rest;
    # the constant keeps features of a single text small.
    power = np.bincount(columns, values ** 2, kinds * BUCKETS)
    scale = 1 / np.sqrt(power / len(own) + 1e-3)
    values = values * scale[columns]
    y = label[learn]
    balance = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, bias = np.zeros(kinds * BUCKETS), 0.0
    norm = np.bincount(rows, values ** 2, len(own)).mean() + 1
    for _ in range(epochs):
        z = np.bincount(rows, w[columns] * values, len(own)) + bias
        error = balance * (y - 1 / (1 + np.exp(-np.clip(z, -30, 30))))
        w += 4 * rate * (np.bincount(columns, error[rows] * values, len(w)) / norm - 1e-4 * w)
        bias += 4 * rate * error.sum() / norm
    model = QualityModel((w * scale).reshape(kinds, BUCKETS).astype(np.float32), 1.0, 0.0)
    held = [t for t, use in zip(texts, learn) if not use] or texts
    known = label[~learn] if (~learn).any() else label
    raw = np.concatenate([model.raw(Texts(pa.array(held[i:i + 200], pa.string()))) for i in range(0, len(held), 200)])
    model.slope, model.offset = calibrate(raw, known, totals)
    return model


def quality_verdicts(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, the counts, ``base_failed``, ``probability`` and ``kept``.

    A null or empty text has no words and fails.  Nothing but the text is read, repeated
    rows get equal results, and an empty table gives an empty result.
    """
    def judge(column):
        texts = Texts(column)
        count = counts(texts)
        failed, good = base_failed(count), model.probability(texts)
        return {**count, "base_failed": failed, "kept": ~failed & (good >= MIN_PROBABILITY), "probability": good}

    return per_text(docs, id_col, text_col,
                    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                    "base_failed boolean, kept boolean, probability double", judge)


def drop_low_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes every rule."""
    def accept(column):
        texts = Texts(column)
        return ~base_failed(counts(texts)) & (model.probability(texts) >= MIN_PROBABILITY)

    return rows_where(docs, text_col, accept)
