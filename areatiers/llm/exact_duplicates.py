"""Exact duplicates found by an exchange of compressed fingerprints.

Every partition sends each owner of a fingerprint range its sorted fingerprints there as
Golomb-coded gaps.  The owner answers with one bit per fingerprint: does it occur more
than once anywhere?  Only texts behind such suspects are shuffled and compared byte by
byte, so a fingerprint collision never joins two different texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.llm.tables import stored

# With 48 bits, thirty billion texts give about one false suspect in ten thousand.
FINGERPRINT_BITS = 48

# The groups of exact duplicates stated in SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct integers as gaps: quotients in unary, then remainders of k bits.

    The header holds the count and k, the power of two nearest the mean gap.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    k = max(0, int(np.log2(max(1.0, float(values[-1]) / n))))
    quotients = gaps >> k
    unary = np.zeros(int(quotients.sum()) + n, np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    remainders = (gaps[:, None] >> np.arange(k)) & 1
    return (np.array([n, k, len(unary)], "<i8").tobytes() + np.packbits(unary).tobytes()
            + np.packbits(remainders.astype(np.uint8).ravel()).tobytes())


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    if not code:
        return np.zeros(0, np.int64)
    n, k, length = np.frombuffer(code, "<i8", 3).tolist()
    rest = np.frombuffer(code, np.uint8, offset=24)
    split = -(-length // 8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(rest[:split], count=length)), prepend=-1) - 1
    bits = np.unpackbits(rest[split:], count=n * k).reshape(n, k).astype(np.int64)
    return np.cumsum((quotients << k) + (bits << np.arange(k)).sum(axis=1))


def repeated_fingerprints(fingerprints: DataFrame, owners: int) -> DataFrame:
    """The distinct values of the one column ``fingerprint`` that occur more than once."""
    def send(batches):
        own = [batch["fingerprint"].to_numpy(zero_copy_only=False) for batch in batches]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *own]), return_counts=True)
        bounds = np.searchsorted(values, [(i << FINGERPRINT_BITS) // owners for i in range(owners + 1)])
        bounds[-1] = len(values)
        sender = TaskContext.get().partitionId()
        rows = [(i, sender, golomb_encode(values[a:b]), np.packbits(counts[a:b] > 1).tobytes())
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["owner", "sender", "code", "repeated"])

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        sets = [golomb_decode(code) for code in sent["code"]]
        own = [np.unpackbits(np.frombuffer(bits, np.uint8), count=len(s)) for bits, s in zip(sent["repeated"], sets)]
        values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        many = counts > 1
        many[place[np.concatenate(own) > 0]] = True
        bits = np.split(many[place], np.cumsum([len(s) for s in sets])[:-1])
        return pd.DataFrame({"owner": sent["owner"], "sender": sent["sender"],
                             "duplicate": [np.packbits(b).tobytes() for b in bits]})

    def receive(batches):
        for batch in batches:
            for code, bits in zip(batch["code"].to_pylist(), batch["duplicate"].to_pylist()):
                values = golomb_decode(code)
                marked = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(values)) > 0
                yield pa.RecordBatch.from_arrays([pa.array(values[marked])], names=["fingerprint"])

    sent = stored(fingerprints.mapInArrow(send, "owner long, sender long, code binary, repeated binary"),
                  "fingerprints")
    # Stored, so that no task needs one Python worker to answer and another to receive.
    answers = stored(sent.groupBy("owner").applyInPandas(answer, "owner long, sender long, duplicate binary"), "answers")
    return (sent.select("owner", "sender", "code").join(answers, ["owner", "sender"])
            .mapInArrow(receive, "fingerprint long").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows with byte-identical texts form a group; the greatest id stays.  A null text
    counts as empty, so null and empty texts are copies of each other.  A null id never
    stays unless its whole group has none.  Rows that repeat the id that stays are all
    marked ``kept``.  An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - FINGERPRINT_BITS).alias("fingerprint")
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suspects = stored(repeated_fingerprints(rows.select(fingerprint), owners), "suspects")
    groups = (rows.withColumn("fingerprint", fingerprint).join(suspects, "fingerprint", "left_semi")
              .groupBy("text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    groups = stored(groups, "copies")
    single = F.col("group_size").isNull()
    return (rows.select("id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
            .select(F.col("id").alias(id_col),
                    F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (single | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))
