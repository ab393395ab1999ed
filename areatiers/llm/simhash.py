"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word
shingles, so similar texts differ in few bits.  Fingerprints are split into blocks.  Two that
differ in at most ``distance`` bits agree in all but so many blocks, so close pairs are found
by joining on choices of whole blocks, and are then verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from areatiers.llm.components import components
from areatiers.llm.tables import per_text, stored

BITS = 64
SEED = 42
# Fingerprints that agree in a choice of blocks are compared in pairs if there are at most
# this many, and through their common neighbours otherwise.
PAIRED = 32
# Bytes of a long text that are split into words at a time.
PIECE_BYTES = 1 << 20


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in A-Z lower case, in lists of about ``PIECE_BYTES``."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        last = max(text.rfind(space, start, start + PIECE_BYTES) for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if last < start:  # one endless word
            last = min((at for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")
                        if (at := text.find(space, start + PIECE_BYTES)) >= 0), default=len(text))
        yield text[start:last].lower().split()
        start = last + 1
    yield text[start:].lower().split()


def shingle_hashes(text: str | None, words: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` words joined by single spaces; all of a shorter text."""
    held, count = [], 0
    for found in word_runs((text or "").encode()):
        held += found
        count += len(found)
        if len(held) >= words:
            runs = zip(*(held[i:] for i in range(words)))
            yield np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
            held = held[len(held) - words + 1:]
    if 0 < count < words:
        yield np.array([xxh64_intdigest(b" ".join(held), SEED)], np.uint64)


def fingerprint(text: str | None, words: int) -> int:
    """The bits set in over half of the text's shingle hashes; 0 for a text without words."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text, words):
        total += len(hashes)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint as a signed 64-bit number, of every row."""
    def run(column: pa.Array):
        return {"bits": np.array([fingerprint(text, words) for text in column.to_pylist()], np.int64)}

    return per_text(docs, id_col, text_col, "bits long", run)


def block_keys(distance: int) -> list[int]:
    """Masks of whole blocks such that bits at most ``distance`` apart agree in one of them.

    There are two blocks more than bits may differ, so some two are always the same.
    """
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [one | other for one, other in combinations(blocks, 2)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def neighbours(bits: Column, distance: int) -> Column:
    """``bits`` with every choice of up to half of ``distance`` bits flipped."""
    flips = [sum(1 << i for i in chosen) for n in range(distance // 2 + 1) for chosen in combinations(range(BITS), n)]
    return F.transform(F.array(*[F.lit(signed(flip)) for flip in flips]), lambda flip: flip.bitwiseXOR(bits))


def close_links(known: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` at most ``distance`` apart.

    Where many fingerprints agree in the same blocks, as among copies with small changes,
    their pairs would grow with the square.  Two of them are at most ``distance`` apart just
    if some third number is within half of it from both, so there each is joined to the least
    one that shares such a neighbour: links in proportion to the fingerprints, none lost.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(signed(mask))).alias("part"))
                     for i, mask in enumerate(block_keys(distance))])
    members = stored(known.select("bits", F.explode(keys).alias("key")), "block_members")
    sizes = stored(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "block_sizes")
    few = stored(members.join(sizes.where(F.col("n") <= PAIRED), "key").select("key", "bits"), "few_members")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = few.toDF("key", "a").join(few.toDF("key", "b"), "key").where((F.col("a") < F.col("b")) & near).select("a", "b")
    many = members.join(sizes.where(F.col("n") > PAIRED), "key", "left_semi").select("bits").distinct()
    around = many.select("bits", F.explode(neighbours(F.col("bits"), distance)).alias("middle"))
    least = around.groupBy("middle").agg(F.min("bits").alias("a"), F.collect_set("bits").alias("others")).where(F.size("others") > 1)
    stars = least.select("a", F.explode("others").alias("b")).where("a < b")
    return stored(pairs.unionByName(stars).distinct(), "close_links")


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                         distance: int = 2) -> DataFrame:
    """Per row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Rows whose fingerprints differ in at most ``distance`` bits (an even number) are linked,
    and ``component_id`` is the smallest id reachable over links.  Shingles are runs of
    ``words`` words, repeats included, ignoring the case of A-Z.  Null, empty and wordless
    texts have fingerprint 0 and are linked like any other.  A null id is never the smallest
    unless a whole component has none.  An empty table gives an empty result.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    found = stored(fingerprints(docs, id_col, text_col, words).withColumnRenamed(id_col, "id"), "fingerprints")
    classes = stored(found.groupBy("bits").agg(F.min("id").alias("least")), "distinct_fingerprints")
    links = close_links(classes.select("bits"), distance)
    grouped = classes.join(components(links).withColumnRenamed("node", "bits"), "bits", "left")
    grouped = stored(grouped.select("bits", "least", F.coalesce("component", "bits").alias("component")), "grouped")
    first = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = stored(grouped.join(first, "component").select("bits", "component_id"), "fingerprint_groups")
    return found.join(groups, "bits").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                                             "component_id")
