"""Byte-pair encoding and decoding of whole corpora with a given vocabulary.

Texts are cut into words with their leading space, which the vocabulary encodes
independently of each other.  Distinct words are gathered from all texts and encoded
together, and their ids go back to the places where they stood.  Decoding looks each id up in the table of pieces.
"""

from __future__ import annotations

import functools
import hashlib
import json
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.llm.tables import parts, stored
from areatiers.llm.text import Texts, ragged_take

# How byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text bytes whose distinct words are gathered together, and words an encoder remembers.
BLOCK_BYTES = 24 << 20
REMEMBERED_WORDS = 200_000
# Packed bytes of words that are encoded together, and classes of words by the logarithm of their frequency.
SHARE_BYTES = 4 << 20
RARITIES = 40
# Words that agree in so many bytes are encoded by the same task.
OWNED_BYTES = 4


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write bytes as characters: printable Latin-1 ones as themselves, and
    the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class WordEncoder:
    """Encodes words, and texts by their words, remembering the words of earlier texts.

    ``vocabulary`` is the text of a tokenizer file for byte-level BPE whose ids follow the
    order of merges.  Special tokens written out in a text become their own ids.
    """

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        byte = byte_of_character()
        ranks = {bytes(byte[c] for c in piece): i for piece, i in file["model"]["vocab"].items() if piece not in special}
        made = [file["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        pieces = {i: p for p, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.lengths = np.array([len(p) for p in self.pieces])
        self.forget()

    def _encode(self, text: bytes) -> np.ndarray:
        ids = self.encoding.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all")
        return ids.astype("<u4")

    def forget(self) -> None:
        self.hashes, self.tokens = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all words, and where each word's begin and how many they are."""
        spaced = np.array([w[:1] == b" " and len(w) > 1 for w in words], bool)
        together = [w for w, s in zip(words, spaced) if s]
        return self._words(spaced, b"".join(together), np.array([len(w) for w in together], np.int64),
                           [w for w, s in zip(words, spaced) if not s])

    def _words(self, spaced: np.ndarray, together: bytes, lengths: np.ndarray,
               others: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``words``, for those marked ``spaced``, joined and with their lengths, and the others."""
        # Words that begin with a space can be encoded as one text: no piece crosses it.
        ids = self._encode(together) if together else np.zeros(0, "<u4")
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(lengths)) + 1
        alone = [self._encode(w) for w in others]
        size, begin = np.zeros(len(spaced), np.int64), np.zeros(len(spaced), np.int64)
        size[spaced], size[~spaced] = np.diff(ends, prepend=0), [len(x) for x in alone]
        begin[spaced] = ends - size[spaced]
        begin[~spaced] = len(ids) + np.cumsum(size[~spaced]) - size[~spaced]
        return np.concatenate([ids, *alone]), begin, size

    def texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and each text's first."""
        starts, ends, first = texts.chunks()
        distinct, at, codes = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, 0)[place] != distinct
        new |= place == len(self.hashes)
        if new.any():
            a, b = starts[at[new]], ends[at[new]]
            spaced = (texts.bytes[a] == 32) & (b - a > 1)
            together = texts.bytes[ragged_take(a, b - a, np.flatnonzero(spaced))[0]].tobytes()
            others = [texts.bytes[i:j].tobytes() for i, j in zip(a[~spaced].tolist(), b[~spaced].tolist())]
            ids, begin, size = self._words(spaced, together, (b - a)[spaced], others)
            self.begin = np.insert(self.begin, place[new], begin + len(self.tokens))
            self.size = np.insert(self.size, place[new], size)
            self.hashes = np.insert(self.hashes, place[new], distinct[new])
            self.tokens = np.concatenate([self.tokens, ids])
            place = np.searchsorted(self.hashes, distinct)
        at, bounds = ragged_take(self.begin, self.size, place[codes])
        return self.tokens[at], bounds[first]


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    return WordEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text, which tasks receive with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def distinct_words(texts: Texts) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in text order, and each text's first word."""
    starts, ends, first = texts.chunks()
    _, at, codes = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
    raw = texts.bytes.tobytes()
    return [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], codes, first


def _shrink(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 9).compress(data, asbytes=True)


def _restore(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _pack(values: np.ndarray) -> bytes:
    """Small integers as compressed byte planes."""
    return _shrink(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_restore(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def packed_words(words: list[bytes], codes: np.ndarray, owners: int) -> tuple[np.ndarray, list[dict]]:
    """``codes`` renumbered, and each owner's share of the words they stand for.

    Frequent words get small numbers, so codes take little space.  Words about as frequent
    are numbered by owner, and then in order.  Words that begin alike have one owner, since
    they take little space together.  An owner gets its words by rising number, with the
    count of those in each ``rarity``.
    """
    words = [w.decode("utf-8", "replace").encode() for w in words]
    owner = np.array([zlib.crc32(w[:OWNED_BYTES]) % owners for w in words], np.int64)
    rarity = RARITIES - 1 - np.log2(np.bincount(codes, minlength=len(words))).astype(np.int64)
    order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
    order = order[np.lexsort((owner[order], rarity[order]))]
    number = np.empty(len(words), np.int64)
    number[order] = np.arange(len(words))
    order = order[np.argsort(owner[order], kind="stable")]
    shares = []
    for own in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if words else []:
        share = [words[i] for i in own.tolist()]
        shares.append({"owner": int(owner[own[0]]), "rarities": _pack(np.bincount(rarity[own], minlength=RARITIES)),
                       "lengths": _pack(np.array([len(w) for w in share])), "letters": _shrink(b"".join(share))})
    return number[codes], shares


def word_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Blocks of texts: their ids, the bounds and codes of their words, and the words."""
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = pa.struct([("owner", pa.int32()), ("rarities", pa.binary()), ("lengths", pa.binary()), ("letters", pa.binary())])

    def split(batches):
        task, count = TaskContext.get().partitionId(), 0
        ids, sizes, codes, numbers, held = [], [], [], {}, 0

        def block():
            own, shares = packed_words(list(numbers), np.concatenate(codes), owners)
            return pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + count]), pa.array([ids], pa.list_(id_type)), pa.array([_pack(np.concatenate(sizes))]),
                 pa.array([_pack(own)]), pa.array([shares], pa.list_(share))],
                names=["block", "ids", "sizes", "codes", "words"])

        for batch in batches:
            id_type = batch["id"].type
            for part in parts(batch):
                texts = Texts(part["text"])
                words, code, first = distinct_words(texts)
                number = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
                ids.extend(part["id"].to_pylist())
                sizes.append(np.diff(first))
                codes.append(number[code])
                held += len(texts.bytes)
                if held >= BLOCK_BYTES:
                    yield block()
                    ids, sizes, codes, numbers, held, count = [], [], [], {}, 0, count + 1
        if ids:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = "array<struct<owner: int, rarities: binary, lengths: binary, letters: binary>>"
    return stored(rows.mapInArrow(split, f"block long, ids array<{kind}>, sizes binary, codes binary, words {words}"),
                  "word_blocks")


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``token_ids`` (array of int) and ``decoded`` (the ids' text).

    A null or empty text has no ids and decodes to the empty text.  Repeated rows and null
    ids are kept as they are, other columns are ignored, and an empty table gives an empty
    result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(ids, tokens, first):
        pieces = pa.array(encoder(vocabulary).pieces, pa.binary())
        for a in range(0, len(ids), 256):
            own = first[a:a + 257]
            data = pieces.take(pa.array(tokens[own[0]:own[-1]])) if own[-1] > own[0] else pa.array([], pa.binary())
            raw, ends = _joined(data)
            text = pa.array([raw[i:j].decode("utf-8", "replace") for i, j in zip(ends[own[:-1] - own[0]], ends[own[1:] - own[0]])], pa.string())
            lists = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)), pa.array(tokens[own[0]:own[-1]].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([ids[a:a + 256], lists, text], names=[id_col, "token_ids", "decoded"])

    return _encoded(docs, vocabulary, id_col, text_col, rows, f"`{id_col}` {kind}, token_ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The digests of what ``encode_and_decode`` gives: of the decimal ids joined by commas, and
    of the decoded text in UTF-8.  They are taken where the ids are put together, so ids and
    decoded texts aren't moved or stored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(ids, tokens, first):
        pieces = pa.array(encoder(vocabulary).pieces, pa.binary())
        numbers = pa.array([b"%d," % i for i in range(len(pieces))], pa.binary())
        digests = {"ids_sha256": [], "decoded_sha256": []}
        for a in range(0, len(ids), 256):
            own = first[a:a + 257]
            for name, table, cut in (("ids_sha256", numbers, 1), ("decoded_sha256", pieces, 0)):
                raw, ends = _joined(table.take(pa.array(tokens[own[0]:own[-1]])))
                begin, end = ends[own[:-1] - own[0]], ends[own[1:] - own[0]]
                digests[name] += [hashlib.sha256(raw[i:max(i, j - cut)]).hexdigest() for i, j in zip(begin.tolist(), end.tolist())]
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), *map(pa.array, digests.values())],
                                         names=[id_col, "n_tokens", *digests])

    return _encoded(docs, vocabulary, id_col, text_col, rows, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _joined(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of a binary array without gaps, and where each value begins."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    return values.buffers()[2].to_pybytes(), ends.astype(np.int64)


def _encoded(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, rows, schema: str) -> DataFrame:
    """``rows`` of each block's ids: (document ids, token ids, each document's first token)."""
    blocks = word_blocks(docs, id_col, text_col)

    def encode(batches):
        # All blocks' shares of an owner meet here, so a word is encoded once for many blocks.
        for batch in batches:
            for part in parts(batch, "letters", SHARE_BYTES):
                lengths = [_unpack(x) for x in part["lengths"].to_pylist()]
                letters = pa.py_buffer(b"".join(map(_restore, part["letters"].to_pylist())))
                bounds = np.concatenate([[0], np.cumsum(np.concatenate(lengths), dtype=np.int64)])
                words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), letters])
                words = words.dictionary_encode()
                ids, begin, size = encoder(vocabulary).words(words.dictionary.to_pylist())
                code = words.indices.to_numpy()
                out = []
                for own in np.split(code, np.cumsum([len(x) for x in lengths])[:-1]):
                    out.append((_pack(size[own]), _shrink(ids[ragged_take(begin, size, own)[0]].tobytes())))
                yield pa.RecordBatch.from_arrays([part["block"], part["owner"], part["rarities"], *map(pa.array, zip(*out))],
                                                 names=["block", "owner", "rarities", "counts", "tokens"])

    words = blocks.select("block", F.inline("words"))
    words = (words.repartition("owner").sortWithinPartitions("owner")
             .mapInArrow(encode, "block long, owner int, rarities binary, counts binary, tokens binary"))

    def join(held: pa.Table, encoded: pa.Table) -> pa.Table:
        encoded = encoded.sort_by("owner")
        rarities, count = (np.concatenate([np.zeros(0, "<u4"), *map(_unpack, encoded[c].to_pylist())]) for c in ("rarities", "counts"))
        tokens = np.frombuffer(b"".join(map(_restore, encoded["tokens"].to_pylist())), "<u4")
        begin = np.cumsum(count, dtype=np.int64) - count
        # Numbers rise with rarity, then with the owner.
        word = np.argsort(np.repeat(np.arange(len(rarities)) % RARITIES, rarities), kind="stable")
        out = []
        for ids, sizes, codes in zip(*(held[c] for c in ("ids", "sizes", "codes"))):
            at, ends = ragged_take(begin, count, word[_unpack(codes.as_py())])
            first = ends[np.concatenate([[0], np.cumsum(_unpack(sizes.as_py()), dtype=np.int64)])]
            out += rows(ids.values, tokens[at], first)
        return pa.Table.from_batches(out)

    return (blocks.select("block", "ids", "sizes", "codes").groupBy("block")
            .cogroup(words.groupBy("block")).applyInArrow(join, schema))
