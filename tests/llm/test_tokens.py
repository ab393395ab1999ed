"""Encoding, decoding and packing against the tokenizers library."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from areatiers.llm import bpe, packing
from areatiers.llm.text import Texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(PATH)


@pytest.fixture(scope="module")
def expected(odd_rows):
    tokenizer = Tokenizer.from_file(PATH)
    return sorted(((i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in odd_rows), key=str)


def test_ids_and_text_round_trip(odd_docs, odd_rows, expected, vocabulary):
    rows = bpe.encode_and_decode(odd_docs, vocabulary).collect()
    assert sorted(((r["doc_id"], r["token_ids"]) for r in rows), key=str) == expected
    assert sorted((str(r["doc_id"]), r["decoded"]) for r in rows) == sorted((str(i), t or "") for i, t in odd_rows)


def test_digests_are_of_the_ids_and_the_text(odd_docs, no_docs, expected, vocabulary):
    tokenizer = Tokenizer.from_file(PATH)
    rows = bpe.encoding_digests(odd_docs, vocabulary).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = [(i, len(ids), digest(",".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))) for i, ids in expected]
    assert sorted(map(tuple, rows), key=str) == sorted(wanted, key=str)
    assert bpe.encoding_digests(no_docs, vocabulary).count() == 0


def test_words_are_sent_in_less_space_than_they_take():
    """Invented words: those of every owner can be told from the codes, and are packed small."""
    words = [f" {a}{b}{c}".encode() for a in ("stone", "river", "cloud") for b in ("field", "bank", "top") for c in range(1000)]
    codes = np.random.default_rng(3).zipf(1.3, 200_000) % len(words)
    words, codes = [words[i] for i in np.unique(codes)], np.unique(codes, return_inverse=True)[1]
    numbers, shares = bpe.packed_words(words, codes, 7)
    named = {}
    for share in shares:
        letters, lengths = bpe._restore(share["letters"]), bpe._unpack(share["lengths"])
        ends = np.cumsum(lengths).tolist()
        named[share["owner"]] = [letters[b - n:b] for n, b in zip(lengths.tolist(), ends)]
    assert sorted(sum(named.values(), [])) == sorted(words)
    found = {}
    for number, code in zip(numbers.tolist(), codes.tolist()):
        assert found.setdefault(number, words[code]) == words[code]
    for own in named.values():
        places = {w: n for n, w in found.items()}
        assert [places[w] for w in own] == sorted(places[w] for w in own)
    assert sum(len(s["letters"]) + len(s["lengths"]) for s in shares) < sum(map(len, words)) / 2


def test_an_encoder_remembers_few_words(vocabulary):
    """Invented words, none of them twice, so that remembering them is of no use."""
    encoder = bpe.WordEncoder(vocabulary)
    for start in range(0, 400_000, 50_000):
        ids, first = encoder.texts(Texts(pa.array([" ".join(f"w{i}" for i in range(start, start + 50_000))])))
        assert len(encoder.hashes) <= 250_000
    wanted = Tokenizer.from_file(PATH).encode(" ".join(f"w{i}" for i in range(350_000, 400_000)), add_special_tokens=False).ids
    assert ids.tolist() == wanted and first.tolist() == [0, len(wanted)]


def test_every_token_is_packed_once(odd_docs, no_docs, expected, vocabulary):
    rows = packing.pack(odd_docs, vocabulary).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append(r)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= 1024
    for i, ids in expected:
        if i in (None, 14):
            continue
        ids = np.array([*ids, 0], "<u4")
        end = 0
        for r in sorted(texts[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (end, len(ids))
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:end].tobytes())
        assert end == len(ids)
    assert sum(r["length"] for r in rows) == sum(len(ids) + 1 for _, ids in expected)
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_alike_texts_share_sequences(spark, vocabulary):
    """Two invented topics without common words: sequences hardly mix them."""
    dice = np.random.default_rng(1)
    topics = [[f"{c}{w}" for w in ("amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath")] for c in ("k", "z")]
    rows = [(i, " ".join(dice.choice(topics[i % 2], 60))) for i in range(200)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).collect()
    mixed = defaultdict(set)
    for r in packed:
        mixed[r["sequence_id"]].add(r["doc_id"] % 2)
    assert sum(len(kinds) == 2 for kinds in mixed.values()) <= 0.2 * len(mixed)


def test_alike_texts_share_sequences_in_many_shards(spark, vocabulary, monkeypatch):
    """Invented topics with few texts each, far more texts than a shard holds."""
    monkeypatch.setattr(packing, "SHARD_TEXTS", 64)
    dice = np.random.default_rng(2)
    topics = [["".join(dice.choice(list("bcdfgklmnprstvz"), 5)) for _ in range(12)] for _ in range(60)]
    rows = [(i, " ".join(dice.choice(topics[i % 60], 80))) for i in range(1800)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).collect()
    tokens = defaultdict(lambda: defaultdict(int))
    for r in packed:
        tokens[r["sequence_id"]][r["doc_id"] % 60] += r["length"]
    assert sum(max(kinds.values()) for kinds in tokens.values()) > 0.7 * sum(r["length"] for r in packed)


def test_short_texts_fill_windows_with_alike_ones(spark, vocabulary):
    """Invented topics of short texts, so that a window takes far more than one fetch of neighbours."""
    dice = np.random.default_rng(3)
    topics = [["".join(dice.choice(list("bcdfgklmnprstvz"), 5)) for _ in range(4)] for _ in range(10)]
    rows = [(i, " ".join(dice.choice(topics[i % 10], 4))) for i in range(3000)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).collect()
    tokens = defaultdict(lambda: defaultdict(int))
    for r in packed:
        tokens[r["sequence_id"]][r["doc_id"] % 10] += r["length"]
    assert sum(max(kinds.values()) for kinds in tokens.values()) > 0.7 * sum(r["length"] for r in packed)


def test_texts_are_placed_without_sending_them_back(spark, vocabulary, monkeypatch):
    """Python returns a place for each remainder of a text, not the remainder."""
    monkeypatch.setattr(packing, "SHARD_TEXTS", 64)
    rows = [(i, f"invented text number {i} of topic {i % 7}") for i in range(200)]
    rests = packing.windows(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, "doc_id", "text")
    frequency, n, tokens = packing.document_frequencies(rests)
    placed = packing.place_texts(rests, np.log1p(n / (frequency + 0.5)), tokens / n, n)
    assert "MapInArrow" not in placed._jdf.queryExecution().executedPlan().toString()
    assert placed.columns == [*rests.columns, "place", "shard"]
    assert {r["id"] for r in placed.collect()} == set(range(200))
    assert placed.select("shard").distinct().count() == 4
