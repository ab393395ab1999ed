"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams that occur in both (a blended spectrum of
several lengths, presence only), relative to how many each has.  A few hundred landmark
texts stand for the whole kernel (Nystrom's approximation), and one ridge regression per
language is solved on them.  Scoring is two matrix products for each batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatiers.llm.tables import per_text, rows_where, stored
from areatiers.llm.text import LETTER_CASE_FOLD, Texts, owners

GRAM_BUCKETS = 1 << 12
GRAM_LENGTHS = (1, 2, 3)
UNKNOWN = "und"
# A text whose best language has less of the total score than this is in none of them.
MIN_SCORE = 0.3
# Texts whose n-grams are held at a time, with a number for each of the buckets.
TEXTS_AT_ONCE = 500


def presence(texts: Texts) -> np.ndarray:
    """Which hashed n-grams occur in each text, scaled to unit length."""
    found = np.zeros((len(texts), GRAM_BUCKETS), np.float32)
    flat = found.reshape(-1)
    data = LETTER_CASE_FOLD.astype(np.uint32)[texts.bytes]
    row = (owners(texts.offsets) * GRAM_BUCKETS).astype(np.int64)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, max(GRAM_LENGTHS) + 1):
        size = len(data) - n + 1
        if size <= 0:
            break
        gram = gram[:size] * np.uint32(257) + data[n - 1:]
        if n in GRAM_LENGTHS:
            at = row[:size] + ((gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(20))
            flat[at if n == 1 else at[row[:size] == row[n - 1:]]] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmarks' n-grams, and each language's coefficients on the kernel with them."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        kernel = presence(texts) @ self.landmarks.T
        return kernel @ self.coefficients


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """A model from texts and their languages; landmarks are spread over the languages, two for
    each where there are many."""
    known = sorted(set(languages))
    if not known:
        return LanguageModel([], np.zeros((1, GRAM_BUCKETS), np.float32), np.zeros((1, 0), np.float32))
    place = {x: i for i, x in enumerate(known)}
    label = np.array([place[x] for x in languages])
    features = np.concatenate([presence(Texts(pa.array(texts[i:i + TEXTS_AT_ONCE], pa.string()))) for i in range(0, len(texts), TEXTS_AT_ONCE)])
    turn = np.zeros(len(label), np.int64)
    for k in range(len(known)):
        turn[label == k] = np.arange((label == k).sum())
    chosen = features[np.argsort(turn, kind="stable")[:max(landmarks, 2 * len(known))]]
    among = (chosen @ chosen.T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    use = values > 1e-6 * values.max() if values.max() > 0 else np.zeros(len(values), bool)
    whiten = vectors[:, use] / np.sqrt(values[use])
    mapped = (features @ chosen.T) @ whiten
    target = (label[:, None] == np.arange(len(known))).astype(np.float64)
    weight = (1 / np.bincount(label))[label][:, None]
    solved = np.linalg.solve(mapped.T @ (mapped * weight) + ridge * np.eye(mapped.shape[1]), mapped.T @ (target * weight))
    return LanguageModel(known, chosen, (whiten @ solved).astype(np.float32))


def language_sample(docs: DataFrame, where: Column, per_language: int = 400, max_chars: int = 20_000,
                    total: int = 8000) -> tuple[list[str], list[str]]:
    """Texts and languages to fit on: distinct texts, at most ``per_language`` of each language.

    Where there are many languages, each has fewer, ``total`` in all.  Texts are chosen by
    their hash, so the choice is the same on every run and doesn't depend on how often a text
    occurs.  Null languages, null texts and texts longer than ``max_chars`` are left out.
    """
    rows = docs.where(where & F.col("lang").isNotNull() & (F.length("text").between(1, max_chars)))
    rows = rows.select("lang", F.xxhash64("text").alias("hash"), "text")
    hashes = stored(rows.select("lang", "hash").distinct(), "language_texts")
    each = max(1, min(per_language, total // max(1, hashes.select("lang").distinct().count())))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = hashes.withColumn("turn", turn).where(F.col("turn") <= each).orderBy("turn", "lang").limit(total)
    found = (rows.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"])
             .groupBy("lang", "hash").agg(F.min("text").alias("text")).toArrow().sort_by([("lang", "ascending"), ("hash", "ascending")]))
    return found["text"].to_pylist(), found["lang"].to_pylist()


def _classify(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The best language's place and its share of the positive scores; -1 without letters."""
    if not model.languages or not len(column):
        return np.full(len(column), -1), np.zeros(len(column))
    scores = np.concatenate([model.scores(Texts(column[i:i + TEXTS_AT_ONCE])) for i in range(0, len(column), TEXTS_AT_ONCE)])
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    positive = np.clip(scores, 0, None)
    share = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-30)
    return np.where(letters, scores.argmax(axis=1), -1), np.where(letters, share, 0.0).astype(np.float64)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    The language is ``und`` with score 0 where the text is null or has no letter, or the
    model knows no language.  Only the text is read; an empty table gives an empty result.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(column):
        best, score = _classify(model, column)
        return {"lang_pred": names[best], "score": score.astype(np.float64)}

    return per_text(docs, id_col, text_col, "lang_pred string, score double", run)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                           min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in one of the model's languages."""
    return rows_where(docs, text_col, lambda column: _classify(model, column)[1] >= min_score)
