"""A keyed table kept current by upserts, as a log of changes that is merged now and then.

Upsert ``n`` writes only its own rows, one per key, as the complete folder ``v<n>``.  After
every ``MERGE_EVERY`` upserts the current table is written whole under ``merged``, so a
reader merges that copy with a bounded number of changes.  A stopped upsert leaves an
incomplete folder, which readers pass over and a replay writes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatiers.operators.history import latest_customer_rows
from areatiers.sources.stored import file_system, is_complete, path_exists

MERGE_EVERY = 32


def version_dir(path: str, version: int) -> str:
    return f"{path}/v{version:09d}"


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written versions, ascending."""
    if not path_exists(spark, path):
        return []
    fs, jpath = file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    found = sorted(int(name[1:]) for name in names if name.startswith("v") and name[1:].isdigit())
    return [v for v in found if is_complete(spark, version_dir(path, v))]


def read_current(spark: SparkSession, path: str, merge=latest_customer_rows) -> DataFrame | None:
    """The current table, or None when nothing was written yet."""
    copies = f"{path}/merged"
    merged = versions(spark, copies)[-1:]
    folders = [version_dir(copies, v) for v in merged]
    folders += [version_dir(path, v) for v in versions(spark, path) if not merged or v > merged[0]]
    if not folders:
        return None
    rows = spark.read.parquet(*folders)
    return rows if len(folders) == 1 else merge(rows)


def upsert_latest(spark: SparkSession, updates: DataFrame, path: str, version: int | None = None,
                  merge=latest_customer_rows, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Merge ``updates`` into the table at ``path``, the newest row per key winning.

    ``version`` numbers the upsert (a streaming batch passes its batch id, so a replayed
    batch isn't applied twice); by default it is the next number.  ``merge`` reduces rows to
    one per key whatever their order.  Returns the new current table.
    """
    done = versions(spark, path)
    if version is None:
        version = done[-1] + 1 if done else 0
    if version not in done:
        merge(updates).write.mode("overwrite").parquet(version_dir(path, version))
    merged = max(versions(spark, f"{path}/merged"), default=-1)
    if version - merged >= merge_every:
        read_current(spark, path, merge).write.mode("overwrite").parquet(version_dir(f"{path}/merged", version))
    return read_current(spark, path, merge)
