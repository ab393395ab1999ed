"""Packing texts into training sequences with lexically similar neighbours.

A text's full windows are sequences of their own.  What remains of each text is indexed by
its token ids in sharded BM25 inverted indexes; each seed takes its best unused neighbours
until its window is full, and other texts only when none is alike.  The last neighbour is cut to fit and its rest is packed later.

Texts are dealt to shards by what they share: each goes to the landmark text it is most
like, and landmarks are lined up so that like ones are close.  A seed sees its own shard
only, so a neighbour that is more like another landmark can be missed.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.llm.bpe import encoder
from areatiers.llm.tables import parts, stored
from areatiers.llm.text import Texts, ragged_take

WINDOW = 1024
END_ID = 0
# Remainders in one shard of the index, on average.
SHARD_TEXTS = 4096
LANDMARKS = 4096
# Texts for each shard that the bounds between shards are estimated from.
BOUND_SAMPLE = 128
QUERY_TERMS = 24
# Neighbours fetched at a time.
NEIGHBOURS = 16
K1, B = 1.2, 0.75

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def windows(docs: DataFrame, vocabulary: str, id_col: str, text_col: str) -> DataFrame:
    """Each text's tokens cut into windows: full ones as finished pieces, the rest with ids."""
    def cut(batches):
        task = TaskContext.get().partitionId()
        dice = np.random.default_rng(task)
        made = 0
        for batch in batches:
            for part in parts(batch):
                tokens, first = encoder(vocabulary).texts(Texts(part["text"]))
                # Every text's end id goes behind its tokens.
                bounds = first + np.arange(len(first))
                ids, inner = np.full(bounds[-1], END_ID, "<u4"), np.ones(bounds[-1], bool)
                inner[bounds[1:] - 1] = False
                ids[inner] = tokens
                size = np.diff(bounds)
                pieces = -(-size // WINDOW)
                text = np.repeat(np.arange(len(size)), pieces)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * WINDOW
                length = np.minimum(size[text] - start, WINDOW)
                begin, data = 4 * (bounds[text] + start), ids.tobytes()
                raw = [data[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())]
                full = length == WINDOW
                # Odd sequence ids belong to full windows, even ones to packed sequences.
                number = made + np.cumsum(full)
                made = int(number[-1])
                arrays = [part["id"].take(pa.array(text)), *map(pa.array, (
                    start, length, [zlib.crc32(x) for x in raw], size[text], 2 * ((task << 36) + number) + 1, np.zeros(len(text), np.int64))),
                    pa.array(raw, pa.binary(), mask=full), pa.array(dice.integers(0, 1 << 40, len(text)))]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "start", "length", "ids_crc32", "doc_tokens",
                                                                "sequence_id", "offset", "ids", "dice"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(cut, f"id {kind}, {PIECE}, ids binary, dice long"), "windows")


def document_frequencies(rests: DataFrame) -> tuple[np.ndarray, int, int]:
    """In how many remainders each token id occurs, how many there are, and their tokens.

    Counts are summed in Spark over all rows; the driver gets one row per token id.
    """
    def count(batches):
        total, last, places = np.zeros(0, np.int64), np.zeros(0, np.int64), np.arange(WINDOW)
        for batch in batches:
            for row in batch["ids"]:
                own = np.frombuffer(row.as_buffer(), "<u4")
                if (top := int(own.max())) >= len(total):
                    total, last = (np.pad(x, (0, top + 1 - len(x))) for x in (total, last))
                # A token counts where it stands last.
                place = places[:len(own)]
                last[own] = place
                total[own[last[own] == place]] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    found = rests.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(int(max(found["token"].to_pylist(), default=0)) + 1, np.int64)
    frequency[found["token"].to_numpy()] = found["n"].to_numpy()
    size = rests.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    return frequency, size["n"], size["tokens"]


def joined(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Token lists as one array, and their bounds."""
    return np.concatenate(lists), np.concatenate([[0], np.cumsum([len(x) for x in lists])])


def weighted_terms(tokens: np.ndarray, first: np.ndarray, idf: np.ndarray,
                   mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct tokens as (text, token, BM25 weight), and the places of its
    strongest ones, best first, which make up its query."""
    keys = np.repeat(np.arange(len(first) - 1) * len(idf), np.diff(first))
    keys += tokens
    keys.sort()
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(at, append=len(keys))
    text, token = (x.astype(np.int32) for x in np.divmod(keys[at], len(idf)))
    del keys, at
    length = (np.diff(first) / mean_length)[text]
    weight = idf[token] * times * (K1 + 1) / (times + K1 * (1 - B + B * length))
    del times, length
    order = np.lexsort((-weight, text))
    rank = np.arange(len(order)) - np.searchsorted(text, np.arange(len(first) - 1))[text]
    return text, token, weight, order[rank < QUERY_TERMS]


class ShardIndex:
    """A BM25 inverted index over a shard's token lists."""

    def __init__(self, tokens: np.ndarray, first: np.ndarray, idf: np.ndarray, mean_length: float):
        self.n = len(first) - 1
        text, token, weight, chosen = weighted_terms(tokens, first, idf, mean_length)
        self.query, self.query_first = token[chosen], np.searchsorted(text[chosen], np.arange(self.n + 1))
        by_token = np.argsort(token, kind="stable")
        self.text, self.weight = text[by_token], weight[by_token]
        self.first = np.searchsorted(token[by_token], np.arange(len(idf) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How much each text shares with ``seed``."""
        terms = self.query[self.query_first[seed]:self.query_first[seed + 1]].tolist()
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms]
        return np.bincount(np.concatenate([self.text[s] for s in spans]),
                           np.concatenate([self.weight[s] for s in spans]), self.n)

    def neighbours(self, score: np.ndarray, used: np.ndarray) -> np.ndarray:
        """The next unused texts with a score, best first; used ones lose theirs."""
        score[used] = 0
        best = np.argpartition(-score, min(NEIGHBOURS, self.n - 1))[:NEIGHBOURS]
        best = best[score[best] > 0]
        return best[np.argsort(-score[best], kind="stable")]


class Landmarks:
    """Places texts on a line where like texts are close."""

    def __init__(self, lists: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.idf, self.mean_length = idf, mean_length
        self.index = ShardIndex(*joined(lists), idf, mean_length)
        # Each landmark is followed by the unused one most like it.
        self.rank, used, spare, now = np.zeros(len(lists), np.int64), np.zeros(len(lists), bool), 0, 0
        for step in range(len(lists)):
            self.rank[now], used[now] = step, True
            near = self.index.neighbours(self.index.scores(now), used)
            while spare < len(lists) and used[spare]:
                spare += 1
            now = int(near[0]) if len(near) else spare

    def places(self, lists: list[np.ndarray], dice: np.ndarray) -> np.ndarray:
        """By the most similar landmark, then the next one, then at random, so that no group
        is too large to be divided.  Texts like no landmark go by their strongest term."""
        text, token, _, chosen = weighted_terms(*joined(lists), self.idf, self.mean_length)
        text, token = text[chosen], token[chosen]
        at, bounds = ragged_take(self.index.first[:-1], np.diff(self.index.first), token)
        cell = np.repeat(text.astype(np.int64) * self.index.n, np.diff(bounds))
        cell += self.index.text[at]
        score = np.bincount(cell, self.index.weight[at], len(lists) * self.index.n).reshape(len(lists), -1)
        every = np.arange(len(lists))
        best = score.argmax(axis=1)
        alike = score[every, best] > 0
        score[every, best] = 0
        major = np.where(alike, self.rank[best], self.index.n)
        minor = np.where(alike, self.rank[score.argmax(axis=1)], token[np.searchsorted(text, every)])
        return (major << 50) + (minor << 30) + dice % (1 << 30)


def place_texts(rests: DataFrame, idf: np.ndarray, mean_length: float, n: int) -> DataFrame:
    """``rests`` with their ``place`` and ``shard``; shards are runs of places of about equal size."""
    shards = -(-n // SHARD_TEXTS)
    if shards <= 1:
        return rests.withColumn("place", F.col("dice")).withColumn("shard", F.lit(0).cast("long"))
    some = rests.orderBy("dice", "ids").limit(LANDMARKS).select("ids").toArrow()["ids"].to_pylist()
    landmarks = Landmarks([np.frombuffer(x, "<u4") for x in some], idf, mean_length)

    def placed(bounds):
        # Tasks send only ids and dice to Python and get places back.
        def run(ids: pa.Array, dice: pa.Array) -> pa.Array:
            found = [landmarks.places([np.frombuffer(x.as_buffer(), "<u4") for x in ids[a:a + 256]], dice[a:a + 256].to_numpy())
                     for a in range(0, len(ids), 256)]
            place = np.concatenate([np.zeros(0, np.int64), *found])
            return pa.StructArray.from_arrays([pa.array(place), pa.array(np.searchsorted(bounds, place, side="right"))],
                                              names=["place", "shard"])
        return F.arrow_udf(run, "place long, shard long")("ids", "dice").alias("at")

    share = min(1.0, BOUND_SAMPLE / SHARD_TEXTS)
    sample = rests.where(F.col("dice") % 10_000 < share * 10_000).select(placed(np.zeros(0, np.int64)))
    sample = np.sort(sample.select("at.place").toArrow()["place"].to_numpy())
    bounds = sample[np.arange(1, shards) * len(sample) // shards] if len(sample) else sample
    return rests.select("*", placed(bounds)).select(*rests.columns, "at.place", "at.shard")


def fill_windows(lengths: np.ndarray, index: ShardIndex) -> list[list[tuple[int, int, int]]]:
    """Sequences of (text, start, length) that hold every token of every text once.

    All sequences are full but the last, which is cut at powers of two.
    """
    begin, used = np.zeros(len(lengths), np.int64), lengths == 0
    sequences, seed = [], 0
    while True:
        while seed < len(lengths) and used[seed]:
            seed += 1
        if seed == len(lengths):
            break
        room, sequence, queue, score, spare = WINDOW, [], [seed], None, seed
        while room and queue:
            text = queue.pop(0)
            take = min(room, int(lengths[text] - begin[text]))
            sequence.append((text, int(begin[text]), take))
            begin[text] += take
            used[text] = begin[text] == lengths[text]
            room -= take
            if room and not queue:
                score = index.scores(text) if score is None else score
                queue = index.neighbours(score, used).tolist()
            if room and not queue:
                # Nothing alike is left, so the next unused text goes in, and then those like it.
                while spare < len(lengths) and used[spare]:
                    spare += 1
                queue, score = [spare] if spare < len(lengths) else [], None
        sequences.append(sequence)
    if sequences and (length := sum(take for *_, take in sequences[-1])) < WINDOW:
        last, sizes = sequences.pop(), [1 << i for i in range(WINDOW.bit_length(), -1, -1) if length >> i & 1]
        for size in sizes:
            sequence = []
            while size:
                text, start, take = last.pop(0)
                own = min(take, size)
                sequence.append((text, start, own))
                if own < take:
                    last.insert(0, (text, start + own, take - own))
                size -= own
            sequences.append(sequence)
    return sequences


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of texts placed in sequences of at most 1024 tokens, one row per piece.

    ``id_col``, ``start`` (the text's ids before the piece), ``length``, ``ids_crc32`` (of the
    piece's ids as little-endian 32-bit integers), ``doc_tokens`` (the text's ids with its
    end id 0), ``sequence_id`` and ``offset`` (the piece's place in its sequence).

    A null or empty text is its end id alone.  Repeated rows and null ids are packed like
    any other, other columns are ignored, and an empty table gives an empty result.
    """
    cut = windows(docs, vocabulary, id_col, text_col)
    rests = cut.where("ids IS NOT NULL")
    frequency, n, tokens = document_frequencies(rests)
    idf = np.log1p((n - frequency + 0.5) / (frequency + 0.5))
    mean_length = tokens / max(n, 1)

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["place", "start"], ignore_index=True)
        lists = [np.frombuffer(ids, "<u4") for ids in shard["ids"]]
        lengths = np.array([len(x) for x in lists])
        index = ShardIndex(*joined(lists), idf, mean_length)
        out = []
        for number, sequence in enumerate(fill_windows(lengths, index)):
            offset = 0
            for text, start, length in sequence:
                out.append((text, start, length, zlib.crc32(lists[text][start:start + length].tobytes()),
                            2 * ((int(shard["shard"].iloc[0]) << 30) + number), offset))
                offset += length
        made = pd.DataFrame(out, columns=["text", "begin", "length", "ids_crc32", "sequence_id", "offset"])
        rows = shard.loc[made["text"], ["id", "start", "doc_tokens"]].reset_index(drop=True)
        return pd.DataFrame({"id": rows["id"], "start": rows["start"] + made["begin"], "length": made["length"],
                             "ids_crc32": made["ids_crc32"], "doc_tokens": rows["doc_tokens"],
                             "sequence_id": made["sequence_id"], "offset": made["offset"]})

    kind = dict(cut.dtypes)["id"]
    placed = place_texts(rests.select("id", "start", "doc_tokens", "ids", "dice"), idf, mean_length, n)
    packed = placed.drop("dice").groupBy("shard").applyInPandas(fill, f"id {kind}, {PIECE}")
    full = cut.where("ids IS NULL").select(packed.columns)
    return full.unionByName(packed).withColumnRenamed("id", id_col)
