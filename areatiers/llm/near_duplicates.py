"""Near-duplicate texts by min-max hashing of word shingles.

Each permutation gives two signature values, the smallest and the largest shingle hash,
so a signature costs half the hash evaluations of plain MinHash.  Texts that agree on a
band of values are candidates; every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.llm.components import components
from areatiers.llm.tables import per_text, stored
from areatiers.llm.text import Texts, mix

PERMUTATIONS = 64
# Greatest chance that a pair exactly at the threshold shares no band.
MISS = 1e-4
# A shingle is rare if at most so many of the texts still open have it.
RARE = 12

_factors = np.random.default_rng(11).integers(1, 1 << 63, (2, PERMUTATIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_rows(threshold: float, values: int = 2 * PERMUTATIONS, miss: float = MISS) -> int:
    """The most signature values a band may hold while pairs at ``threshold`` still meet."""
    fits = [r for r in range(1, values + 1) if (1 - threshold ** r) ** (values // r) <= miss]
    return max(fits, default=1)


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in rising order, and the texts' bounds."""
    hashes, first = texts.shingles(words)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def band_keys(hashes: np.ndarray, first: np.ndarray, rows: int) -> np.ndarray:
    """One key per band for each text, from its smallest and largest permuted hashes.

    ``first`` must bound non-empty sets.  A band's values come from different permutations.
    """
    values = np.empty((2 * PERMUTATIONS, len(first) - 1), np.uint64)
    for i, (factor, shift) in enumerate(_factors.T):
        permuted = hashes * factor + shift
        values[i] = np.minimum.reduceat(permuted, first[:-1])
        values[i + PERMUTATIONS] = np.maximum.reduceat(permuted, first[:-1])
    keys = np.empty((len(first) - 1, len(values) // rows), np.uint64)
    for band in range(keys.shape[1]):
        key = np.full(len(first) - 1, band, np.uint64)
        for row in values[band * rows:(band + 1) * rows]:
            key = mix(key * np.uint64(3) + row)
        keys[:, band] = key
    return keys


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int, rows: int) -> DataFrame:
    """Per row its id, the size and two order-free hashes of its shingle set, and its bands."""
    def sketch(column):
        hashes, first = shingle_sets(Texts(column), words)
        sizes = np.diff(first)
        some = sizes > 0
        bounds = np.append(first[:-1][some], first[-1])
        keys = band_keys(hashes, bounds, rows) if some.any() else np.zeros((0, 1), np.uint64)
        sums = []
        for salt in (1, 2):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)])
            sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
        ends = np.concatenate([[0], np.cumsum(some * keys.shape[1])]).astype(np.int32)
        return {"n_shingles": sizes.astype(np.int64), "set_a": sums[0], "set_b": sums[1],
                "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))}

    return per_text(docs, id_col, text_col, "n_shingles long, set_a long, set_b long, bands array<long>", sketch)


def similar_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach ``percent`` similarity."""
    def as_set(column):
        hashes, first = shingle_sets(Texts(column), words)
        data = pa.py_buffer(hashes.tobytes())
        return {"members": pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * 8), data]).cast(pa.binary())}

    def confirm(batches):
        for batch in batches:
            link = []
            for one, other in zip(batch["set_of_a"], batch["set_of_b"]):
                one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                link.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(link, pa.bool_()))

    pairs = stored(pairs, "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias(id_col)).distinct(), "pair_ids")
    texts = docs.select(id_col, text_col).join(ids, id_col, "left_semi")
    sets = stored(per_text(texts, id_col, text_col, "members binary", as_set), "pair_sets")
    of_a = sets.select(F.col(id_col).alias("a"), F.col("members").alias("set_of_a"))
    of_b = sets.select(F.col(id_col).alias("b"), F.col("members").alias("set_of_b"))
    kinds = dict(pairs.dtypes)
    return stored(pairs.join(of_a, "a").join(of_b, "b").mapInArrow(confirm, f"a {kinds['a']}, b {kinds['b']}"),
                  "similar")


def rare_shingles(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, shingle, n): shingles that at most ``RARE`` of the texts ``ids`` have, n being how many."""
    def as_list(column):
        hashes, first = shingle_sets(Texts(column), words)
        return {"shingles": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))}

    texts = docs.select(id_col, text_col).join(ids.select(F.col("id").alias(id_col)), id_col, "left_semi")
    shingles = stored(per_text(texts, id_col, text_col, "shingles array<long>", as_list), "open_sets")
    shingles = shingles.select(F.col(id_col).alias("id"), F.explode("shingles").alias("shingle"))
    few = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= RARE)
    return stored(shingles.join(few, "shingle"), "rare_shingles")


def possible_pairs(members: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar; no similar pair is left out.

    ``members`` has id, size, component and bucket.  Two texts without a common rare shingle
    have at most their other shingles in common, which rules out most pairs of a bucket.
    The pairs with one are found by it, and there are few for each rare shingle.
    """
    def differ(common):
        enough = common * 100 >= (F.col("size") + F.col("other_size") - common) * percent
        return enough & (F.col("id") < F.col("other")) & (F.col("component") != F.col("other_component"))

    # A text's buckets are as many as there are bands.  Similar texts that share a rare
    # shingle share one among their first ones in hash order, since only few may differ.
    texts = members.groupBy("id", "size", "component").agg(F.collect_set("bucket").alias("buckets"))
    own = rare.groupBy("id").agg(F.count(F.lit(1)).alias("rare"), F.sort_array(F.collect_set("shingle")).alias("shingles"))
    first = F.slice("shingles", 1, (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast("int"))
    texts = stored(texts.join(own, "id", "left").withColumn("shingles", first), "open")

    spread = (F.col("size") - F.coalesce("rare", F.lit(0))).alias("common")
    wide = texts.select(F.explode("buckets").alias("bucket"), "id", "size", "component", spread, "buckets")
    wide = stored(wide.where(F.col("common") * 100 >= F.col("size") * percent), "alike")
    other = wide.toDF("bucket", "other", "other_size", "other_component", "other_common", "other_buckets")
    # A pair counts in the least of the buckets it shares.
    least = F.array_min(F.array_intersect("buckets", "other_buckets")) == F.col("bucket")
    by_bucket = wide.join(other, "bucket").where(differ(F.least("common", "other_common")) & least)

    narrow = stored(texts.select(F.explode("shingles").alias("shingle"), "id", "size", "component"), "first_shingles")
    other = narrow.toDF("shingle", "other", "other_size", "other_component")
    by_shingle = narrow.join(other, "shingle").where(differ(F.least("size", "other_size")))
    pair = [F.col("id").alias("a"), F.col("other").alias("b")]
    return by_bucket.select(*pair).unionByName(by_shingle.select(*pair)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    A text's set holds its distinct runs of ``words`` words, ignoring the case of A-Z; a
    shorter text has one shingle.  Texts whose sets share at least ``percent`` % of their
    union are linked, and ``component_id`` is the smallest id reachable over links.  Null,
    empty and wordless texts have no shingles, are linked with nothing and are kept.  Rows
    that repeat an id belong to one component.  An empty table gives an empty result.

    Texts with equal sets are first reduced to one representative.  In each bucket of
    candidates, members are then compared with the one that shares most buckets, which
    settles groups of many copies in a linear number of pairs.  Of pairs still in different
    components after that, only those are compared that could still be similar.
    """
    found = stored(sketches(docs, id_col, text_col, words, band_rows(percent / 100)), "sketches")
    found = found.withColumnRenamed(id_col, "id")
    classes = (found.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("id").alias("class_id"), F.first("n_shingles").alias("size")))
    classes = stored(classes, "classes")

    first_rows = found.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
    members = first_rows.select("id", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")

    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = (members.join(central, "id").groupBy("bucket")
            .agg(F.max(F.struct("weight", "id", "size")).alias("hub")).select("bucket", "hub.id", "hub.size")
            .toDF("bucket", "hub", "hub_size"))
    close = F.least("size", "hub_size") * 100 >= F.greatest("size", "hub_size") * percent
    pairs = (members.join(hubs, "bucket").where(close & (F.col("id") != F.col("hub")))
             .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    pairs = stored(pairs, "hub_pairs")
    links = similar_pairs(pairs, docs, id_col, text_col, words, percent)
    grouped = components(links)

    placed = (members.join(grouped.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stored(placed.join(mixed.where("low < high").select("bucket"), "bucket", "left_semi"), "unsettled")
    rare = rare_shingles(stored(placed.select("id").distinct(), "unsettled_ids"), docs, id_col, text_col, words)
    rest = possible_pairs(placed.select("bucket", "id", "size", "component"), rare, percent).join(pairs, ["a", "b"], "left_anti")
    more = similar_pairs(rest, docs, id_col, text_col, words, percent)
    if not more.isEmpty():
        grouped = components(links.unionByName(more))

    groups = (classes.join(grouped.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select("set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")))
    return (found.join(groups, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
