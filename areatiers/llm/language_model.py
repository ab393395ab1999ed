"""Scoring texts with a log-bilinear neural language model.

Words fall into classes: each of the most frequent words is its own, the others are
grouped by their last letters.  The neural model predicts a word's class from the classes
of the two words before it; within a class, words follow their smoothed counts.  Counts
come from every training text.  The network is trained with noise-contrastive estimation
on all of them too, in parallel, and its class probabilities are normalised exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.llm.bpe import BLOCK_BYTES, _pack, _unpack
from areatiers.llm.tables import parts, stored
from areatiers.llm.text import LETTER_CASE_FOLD, Texts, segment_sums

FREQUENT_WORDS = 512
SHAPES = 128
CLASSES = 1 + FREQUENT_WORDS + SHAPES  # class 0 ends a text, and stands before its first word
DIMENSIONS = 24
BATCH = 4096
NOISE = 64
MIN_STEPS = 600
RATE = 0.1


def token_blocks(docs: DataFrame, id_col: str, text_col: str, learn: Column) -> DataFrame:
    """Blocks of texts as codes into the block's distinct words.

    ``hashes``, ``shapes`` and ``counts`` (in training texts) describe the distinct words.
    """
    def split(batches):
        task, made, held = TaskContext.get().partitionId(), 0, []
        size = 0

        def block():
            ids, sizes, words, shapes, use = zip(*held)
            sizes, use = np.concatenate(sizes), np.concatenate(use)
            distinct, at, codes = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
            counts = np.bincount(codes[np.repeat(use, sizes)], minlength=len(distinct))
            return pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + made]), pa.array([[i for x in ids for i in x]], pa.list_(id_type)),
                 *[pa.array([x]) for x in (_pack(sizes), use.astype(np.uint8).tobytes(), _pack(codes), distinct.tobytes(),
                                           np.concatenate(shapes)[at].tobytes(), counts.astype("<i8").tobytes())]],
                names=["block", "ids", "sizes", "use", "codes", "hashes", "shapes", "counts"])

        for batch in batches:
            id_type = batch["id"].type
            for part in parts(batch):
                texts = Texts(part["text"])
                starts, ends, first = texts.words()
                last = LETTER_CASE_FOLD[texts.bytes[ends - 1]] * 31 + LETTER_CASE_FOLD[texts.bytes[np.maximum(ends - 2, starts)]]
                held.append((part["id"].to_pylist(), np.diff(first), texts.hashes(starts, ends, fold=True),
                             (last * 2654435761 % (1 << 32) * SHAPES >> 32).astype(np.uint8),
                             part["learn"].to_numpy(zero_copy_only=False)))
                size += len(texts.bytes)
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size, made = [], 0, made + 1
        if held:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    return stored(rows.mapInArrow(split, f"block long, ids array<{kind}>, sizes binary, use binary, codes binary, "
                                         "hashes binary, shapes binary, counts binary"), "token_blocks")


def word_totals(blocks: DataFrame, owners: int) -> DataFrame:
    """For every block, the training counts of its words over all blocks.

    Words are dealt by hash to ``owners`` groups, each block's share as one row.  ``words``,
    ``sums`` and ``kinds`` list each distinct word of the corpus in one row only.
    """
    def ask(batches):
        for batch in batches:
            for block, hashes, shapes, counts in zip(*(batch[c].to_pylist() for c in ("block", "hashes", "shapes", "counts"))):
                hashes = np.frombuffer(hashes, np.uint64)
                owner = (hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
                bounds = np.searchsorted(owner, np.arange(owners + 1))
                rows = [(i, block, int(a), hashes[a:b].tobytes(), shapes[a:b], counts[8 * a:8 * b])
                        for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     names=["owner", "block", "place", "hashes", "shapes", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        hashes, shapes, counts = (np.frombuffer(b"".join(asked[c]), t) for c, t in (("hashes", np.uint64), ("shapes", np.uint8), ("counts", "<i8")))
        _, at, code = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(code, counts).astype("<i8")
        cuts = np.cumsum([len(h) // 8 for h in asked["hashes"]])
        at.sort()
        own = np.split(at, np.searchsorted(at, cuts[:-1]))
        return pd.DataFrame({"block": asked["block"], "place": asked["place"],
                             "totals": [x.tobytes() for x in np.split(total[code], cuts[:-1])],
                             "words": [hashes[x].view(np.int64) for x in own], "sums": [total[code[x]] for x in own],
                             "kinds": [shapes[x].astype(np.int32) for x in own]})

    asked = blocks.select("block", "hashes", "shapes", "counts").mapInArrow(
        ask, "owner long, block long, place long, hashes binary, shapes binary, counts binary")
    return stored(asked.groupBy("owner").applyInPandas(
        answer, "block long, place long, totals binary, words array<long>, sums array<long>, kinds array<int>"), "word_totals")


@dataclass
class Counts:
    """What the training texts count: frequent words, class totals, words and texts."""

    frequent: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def distinct(self) -> int:
        return int(self.class_words.sum())

    def classes(self, hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """The class of each word; ``frequent`` is sorted by hash."""
        if not len(self.frequent):
            return 1 + FREQUENT_WORDS + shapes.astype(np.int64)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, 1 + at, 1 + FREQUENT_WORDS + shapes.astype(np.int64))


def count_classes(totals: DataFrame, texts: int) -> Counts:
    """The driver gets the most frequent words and one row per class, whatever the corpus."""
    words = totals.select(F.explode(F.arrays_zip("words", "sums", "kinds")).alias("w")).select("w.*").where("sums > 0")
    top = words.orderBy(F.desc("sums"), "words").limit(FREQUENT_WORDS).toPandas()
    shapes = words.groupBy("kinds").agg(F.sum("sums").alias("tokens"), F.count(F.lit(1)).alias("words")).toPandas()
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    tokens[1 + FREQUENT_WORDS + shapes["kinds"]], distinct[1 + FREQUENT_WORDS + shapes["kinds"]] = shapes["tokens"], shapes["words"]
    np.subtract.at(tokens, 1 + FREQUENT_WORDS + top["kinds"].to_numpy(np.int64), top["sums"].to_numpy(np.int64))
    np.subtract.at(distinct, 1 + FREQUENT_WORDS + top["kinds"].to_numpy(np.int64), 1)
    hashes = top["words"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    tokens[1:1 + len(top)], distinct[1:1 + len(top)] = top["sums"].to_numpy()[order], 1
    tokens[0], distinct[0] = texts, int(texts > 0)
    return Counts(hashes[order], tokens, distinct)


def sequences(sizes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's class with those of the two before it; each text ends in class 0."""
    ends = np.cumsum(sizes + 1) - 1
    now = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.int64)
    word = np.ones(len(now), bool)
    word[ends] = False
    now[word] = classes
    # Texts are separated by class 0, so only the second word back can lie in another text.
    before = np.concatenate([[0], now])[:len(now)]
    earlier = np.where(before == 0, 0, np.concatenate([[0, 0], now])[:len(now)])
    return now, before, earlier


def start_parameters(counts: Counts) -> np.ndarray:
    """Output vectors, input vectors for both places, and biases at the class frequencies."""
    vectors = np.random.default_rng(5).normal(0, 0.1, (3, CLASSES, DIMENSIONS))
    vectors[0] = 0
    share = (counts.class_tokens + 0.5) / (counts.class_tokens + 0.5).sum()
    return np.concatenate([vectors.ravel(), np.log(share)]).astype(np.float32)


def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    output, first, second = parameters[:-CLASSES].reshape(3, CLASSES, DIMENSIONS)
    return output, first, second, parameters[-CLASSES:]


def train(parameters: np.ndarray, seen: np.ndarray, tokens: tuple[np.ndarray, np.ndarray, np.ndarray], share: np.ndarray,
          dice: np.random.Generator) -> None:
    """Noise-contrastive steps over ``tokens``, which change ``parameters``; a batch shares its noise classes.

    A step is divided by the root of the squared gradients ``seen`` so far, for each parameter
    by itself.  So frequent classes take no greater steps than rare ones, and none can run away.
    """
    output, first, second, bias = unpack_parameters(parameters)
    expected = np.log(NOISE * share).astype(np.float32)
    column = np.arange(DIMENSIONS)

    def rows(at: np.ndarray, change: np.ndarray) -> np.ndarray:
        return np.bincount((at[:, None] * DIMENSIONS + column).ravel(), change.ravel(), CLASSES * DIMENSIONS)

    starts = range(0, len(tokens[0]), BATCH)
    for step in range(max(len(starts), MIN_STEPS)):
        a = starts[step % len(starts)]
        now, before, earlier = (t[a:a + BATCH] for t in tokens)
        context = first[before] + second[earlier]
        noise = dice.choice(CLASSES, NOISE, p=share)
        right = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", context, output[now]) + bias[now] - expected[now], -30, 30)))
        wrong = 1 / (1 + np.exp(np.clip(expected[noise] - context @ output[noise].T - bias[noise], -30, 30)))
        to_context = right[:, None] * output[now] - wrong @ output[noise]
        gradient = np.concatenate([rows(now, right[:, None] * context) - rows(noise, wrong.T @ context),
                                   rows(before, to_context), rows(earlier, to_context),
                                   np.bincount(now, right, CLASSES) - np.bincount(noise, wrong.sum(axis=0), CLASSES)])
        seen += gradient ** 2
        parameters += RATE * gradient / np.sqrt(seen + 1e-8)


def fit(blocks: DataFrame, counts: Counts) -> np.ndarray:
    """Every partition trains on its texts from the same start; the results are averaged by
    tokens, first in about as many groups as each group has partitions, then on the driver."""
    start = start_parameters(counts)
    share = (counts.class_tokens + 0.5) / (counts.class_tokens + 0.5).sum()

    def run(batches):
        parameters, seen, size, task = start.copy(), np.zeros(len(start)), 0, TaskContext.get().partitionId()
        dice = np.random.default_rng(task)
        for batch in batches:
            for sizes, use, codes, hashes, shapes in zip(*(batch[c].to_pylist() for c in ("sizes", "use", "codes", "hashes", "shapes"))):
                sizes, use = _unpack(sizes).astype(np.int64), np.frombuffer(use, np.uint8) > 0
                classes = counts.classes(np.frombuffer(hashes, np.uint64), np.frombuffer(shapes, np.uint8))
                tokens = sequences(sizes[use], classes[_unpack(codes)[np.repeat(use, sizes)]])
                if len(tokens[0]):
                    train(parameters, seen, tokens, share, dice)
                    size += len(tokens[0])
        if not np.isfinite(parameters).all():
            raise FloatingPointError("training gave numbers that aren't finite")
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([float(size)]), pa.array([parameters.tobytes()])],
                                             names=["task", "weight", "parameters"])

    def average(found: pd.DataFrame) -> pd.DataFrame:
        total = sum(w * np.frombuffer(p, np.float32).astype(np.float64) for w, p in zip(found["weight"], found["parameters"]))
        weight = found["weight"].sum()
        return pd.DataFrame({"task": [0], "weight": [weight], "parameters": [(total / weight).astype(np.float32).tobytes()]})

    schema = "task long, weight double, parameters binary"
    found = stored(blocks.select("sizes", "use", "codes", "hashes", "shapes").mapInArrow(run, schema), "parameters")
    groups = max(1, math.isqrt(found.count()))
    found = found.groupBy(F.col("task") % groups).applyInPandas(average, schema).toPandas()
    return np.frombuffer(average(found)["parameters"][0], np.float32) if len(found) else start


def log_normalisers(parameters: np.ndarray) -> np.ndarray:
    """The log of the summed class scores for every pair of preceding classes."""
    output, first, second, bias = unpack_parameters(parameters.astype(np.float32))
    after_first, after_second = np.exp(first @ output.T + bias), np.exp(second @ output.T)
    return np.log(after_first @ after_second.T)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Words ignore the case of A-Z; every text also has one end token.  The model learns from
    the rows where ``learn`` is true.  ``score`` is its log10 probability of the whole text
    and ``base_score`` that of smoothed word counts alone.  A null or empty text is its end
    token.  Repeated rows count again, and with no rows to learn from all words are unknown.
    """
    blocks = token_blocks(docs, id_col, text_col, learn)
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = word_totals(blocks, owners)
    counts = count_classes(totals, docs.where(learn).count())
    parameters = fit(blocks, counts)
    normaliser = log_normalisers(parameters).astype(np.float32)
    n, distinct, ends = counts.tokens, counts.distinct, int(counts.class_tokens[0])

    def score(held: pa.Table, answers: pa.Table) -> pa.Table:
        output, first, second, bias = unpack_parameters(parameters)
        after_first, after_second = first @ output.T + bias, second @ output.T
        out = []
        for row in held.to_batches(max_chunksize=1):
            sizes, codes = _unpack(row["sizes"][0].as_py()).astype(np.int64), _unpack(row["codes"][0].as_py())
            hashes, shapes = np.frombuffer(row["hashes"][0].as_py(), np.uint64), np.frombuffer(row["shapes"][0].as_py(), np.uint8)
            total = np.zeros(len(hashes), np.int64)
            for place, own in zip(answers["place"].to_pylist(), answers["totals"].to_pylist()):
                total[place:place + len(own) // 8] = np.frombuffer(own, "<i8")
            classes = counts.classes(hashes, shapes)
            alone = classes <= FREQUENT_WORDS
            within = np.log10((total + 0.5) / (counts.class_tokens[classes] + 0.5 * (counts.class_words[classes] + 1)))
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            now, before, earlier = sequences(sizes, classes[codes])
            of_class = (after_first[before, now] + after_second[earlier, now] - normaliser[before, earlier]) / math.log(10)
            base = np.log10(total + 0.5)[codes]
            out.append(pa.RecordBatch.from_arrays([
                row["ids"].values, pa.array(sizes + 1), pa.array(segment_sums((total > 0)[codes], bounds) + int(ends > 0)),
                pa.array(np.full(len(sizes), n)),
                pa.array(segment_sums(base, bounds) + math.log10(ends + 0.5) - (sizes + 1) * math.log10(n + 0.5 * (distinct + 1))),
                pa.array(segment_sums(of_class.astype(np.float64), np.concatenate([[0], np.cumsum(sizes + 1)]))
                         + segment_sums(np.where(alone, 0, within)[codes], bounds))],
                names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out)

    kind = docs.schema[id_col].dataType.simpleString()
    return (blocks.drop("use", "counts").groupBy("block").cogroup(totals.select("block", "place", "totals").groupBy("block"))
            .applyInArrow(score, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
