"""How the operators reach their rows: batches of texts in tasks, shared tables between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.sources.stored import fresh_dir, store

# Text bytes that a task holds as arrays at a time; one longer text is handled alone.
PART_BYTES = 1 << 19


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    The scan is the same however often executors are lost, and Spark knows its size.
    """
    return store(df, fresh_dir(df.sparkSession, name))


def parts(batch: pa.RecordBatch, text: str = "text", limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of about ``limit`` text bytes."""
    # Arrow would keep the memory of earlier batches for as long as the worker lives.
    pa.default_memory_pool().release_unused()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def per_text(docs: DataFrame, id_col: str, text_col: str, schema: str,
             compute: Callable[[pa.Array], dict[str, object]]) -> DataFrame:
    """One row per row of ``docs``: its id and what ``compute`` returns for its text.

    Other columns of ``docs`` are not read, so their names can't clash with results.
    """
    def run(batches):
        for batch in batches:
            for part in parts(batch):
                columns = compute(part["text"])
                yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, columns.values())],
                                                 names=[id_col, *columns])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {schema}")


def rows_where(docs: DataFrame, text_col: str, accept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``accept`` marks true.

    Tasks send only the texts to Python and get one truth value back for each.
    """
    def accepted(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.concat_arrays([pa.array(accept(part["text"]), pa.bool_()) for part in parts(batch)] or [pa.array([], pa.bool_())])

    return docs.where(F.arrow_udf(accepted, "boolean")(F.col(text_col).cast("string")))


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of an id: the CRC-32 of its decimal text modulo ``folds`` (null: of '')."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int,
                    where: Column | None = None) -> tuple[list[str], np.ndarray, tuple[int, int]]:
    """Texts and labels to fit a classifier on: at most ``per_class`` rows of each class.

    Also returns how many rows labelled 0 and 1 there are in all.

    Rows are chosen by a hash of their id, so the choice is the same on every run.  Only
    the bounded list of chosen ids is broadcast; texts longer than ``max_chars`` and null
    texts are left out of the sample.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    labels = labels.where(where) if where is not None else labels
    totals = labels.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    order = F.xxhash64("doc_id")
    ids = None
    for value in (0, 1):
        some = labels.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        ids = some if ids is None else ids.unionByName(some)
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .where(F.length("text") <= max_chars).select("doc_id", "text", "label").toArrow())
    rows = rows.sort_by("doc_id")
    return rows["text"].to_pylist(), rows["label"].to_numpy(), tuple(totals)


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id isn't in ``dropped``; rows with a null id stay.

    The ids are stored first, so Spark sends them to the texts where their size allows it.
    """
    return docs.join(stored(dropped.select(id_col), "dropped"), id_col, "left_anti").select(docs.columns)
