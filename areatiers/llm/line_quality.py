"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features describe it and its neighbours, and the
chain makes adjacent lines agree, so one odd line in prose does not count as junk while a
run of them does.  Marginals from the forward-backward recursions, weighted by line
length, make up the document's quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areatiers.llm.calibration import calibrate
from areatiers.llm.tables import per_text
from areatiers.llm.text import NEWLINE, Texts, segment_sums

GOOD_SCORE = 0.3

_BYTES = np.arange(256)
# Byte classes whose share of a line describes it.
CLASSES = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:?")),
    np.isin(_BYTES, list(b"!\"'()-/")),
    np.isin(_BYTES, list(b"#*$%&|<>@[]{}=+_~^\\`")),
]


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-empty line, line lengths in bytes, and each text's first line."""
    starts, ends, first = texts.spans(NEWLINE)
    length = (ends - starts).astype(np.float64)
    word_starts, word_ends, _ = texts.words()
    words = texts.hashes(word_starts, word_ends, fold=True)
    bounds = np.append(np.searchsorted(word_starts, starts), len(words))
    bounds[:-1] = np.minimum(bounds[:-1], bounds[-1])
    n_words = np.diff(bounds)
    again = np.zeros(len(words))
    again[1:] = words[1:] == words[:-1]
    shares = [np.diff(np.concatenate([[0], np.cumsum(c[texts.bytes])])[np.stack([starts, ends])], axis=0)[0] / length
              for c in CLASSES]
    shares.append(segment_sums(again, bounds) / np.maximum(n_words, 1))
    own = np.stack([*shares, *np.sqrt(shares), np.minimum(length / np.maximum(n_words, 1) / 10, 3),
                    np.log1p(n_words) / 5], axis=1)
    # Neighbours' features are zero beyond the ends of the text.
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = np.diff(first) > 0
    before[first[:-1][filled]] = 0
    after[first[1:][filled] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), length, first


def forward_backward(emission: np.ndarray, first: np.ndarray, stay: np.ndarray):
    """Log-odds that each line is good given the lines up to it, and given those after it.

    ``emission`` holds the lines' own log-odds and ``stay`` the 2x2 transition scores.  All
    texts advance together, one line at a time; a text leaves when it has no more lines.
    """
    t = np.exp(stay)
    order = np.argsort(-np.diff(first), kind="stable")
    counts = np.diff(first)[order]
    begin = first[:-1][order]
    forward, backward = emission.copy(), np.zeros(len(emission))
    active = [int(np.searchsorted(-counts, -i, side="left")) for i in range(int(counts.max(initial=0)))]
    for i in range(1, len(active)):
        at = begin[:active[i]] + i
        odds = np.exp(np.clip(forward[at - 1], -40, 40))
        forward[at] += np.log((odds * t[1, 1] + t[0, 1]) / (odds * t[1, 0] + t[0, 0]))
    for i in range(len(active) - 1, 0, -1):
        at = begin[:active[i]] + i
        odds = np.exp(np.clip(emission[at] + backward[at], -40, 40))
        backward[at - 1] = np.log((t[1, 0] + t[1, 1] * odds) / (t[0, 0] + t[0, 1] * odds))
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class LineModel:
    """Feature weights, transition scores, and the calibration of document quality."""

    weights: np.ndarray
    stay: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability that each line is good."""
        return sigmoid(sum(forward_backward(features @ self.weights, first, self.stay)))

    def quality(self, texts: Texts) -> np.ndarray:
        """The length-weighted share of good lines; 0 for a text without lines."""
        features, length, first = line_features(texts)
        good = segment_sums(self.marginals(features, first) * length, first)
        return good / np.maximum(segment_sums(length, first), 1)

    def score(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.quality(texts) + self.offset)


def fit(texts: list[str], label: np.ndarray, totals: tuple[int, int] | None = None, steps: int = 150,
        rate: float = 0.1) -> LineModel:
    """A model from labelled texts (1 good, 0 bad).

    Lines first take their text's label.  A bad text may hold good lines, so after half of
    the steps those that the model finds clearly good are relabelled.  Without labelled
    texts every text scores 0.5.  ``totals`` are the numbers of bad and good texts that
    these were sampled from.
    """
    data = Texts(pa.array(texts, pa.string()))
    features, _, first = line_features(data)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not len(features):
        return model
    label = np.asarray(label, np.float64)
    y = np.repeat(label, np.diff(first))
    bad = y == 0
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    inner = np.ones(len(y), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    parameters = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        forward, backward = forward_backward(features @ model.weights, first, model.stay)
        p = sigmoid(forward + backward)
        if step == steps // 2:
            y = np.where(bad & (p > 0.8), 1.0, y)
        # Joint marginals of each line and the one before it.
        left = np.stack([np.zeros(len(at)), forward[at - 1]])
        right = np.stack([np.zeros(len(at)), (features[at] @ model.weights) + backward[at]])
        joint = left[:, None] + model.stay[:, :, None] + right[None]
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        joint /= joint.sum(axis=(0, 1))
        seen = np.stack([1 - y[at - 1], y[at - 1]])[:, None] * np.stack([1 - y[at], y[at]])[None]
        gradient = np.concatenate([features.T @ (weight * (y - p)), ((seen - joint) * weight[at]).sum(axis=2).ravel()])
        gradient -= 1e-4 * parameters
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        parameters += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        model.weights, model.stay = parameters[:-4].copy(), parameters[-4:].reshape(2, 2).copy()
    model.slope, model.offset = calibrate(model.quality(data), label, totals)
    return model


def line_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``score`` (0 to 1), ``predicted`` (1 good, 0 bad) and ``good_share``.

    A null, empty or blank-line text has no good lines and gets the score of that.  Only
    the text is read; repeated rows score alike and an empty table gives an empty result.
    """
    def run(column):
        share = model.quality(Texts(column))
        score = sigmoid(model.slope * share + model.offset)
        return {"score": score, "predicted": (score >= GOOD_SCORE).astype(np.int32), "good_share": share}

    return per_text(docs, id_col, text_col, "score double, predicted int, good_share double", run)
