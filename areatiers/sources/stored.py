"""Stored tables: typed copies and reports written once and read many times.

A stored table is a directory written by Spark.  It counts as present only when the
write finished, which Spark's committer marks with a ``_SUCCESS`` file; a directory
without it is a partial copy left by a stopped run.  Paths are checked through
Hadoop's file system API so the same code works on local disks and shared storage.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


class PartialTableError(RuntimeError):
    """A stored table exists but was never completely written."""


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (a ``_SUCCESS`` marker)."""
    fs, jpath = file_system(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS")
    return bool(fs.exists(marker))


def table_state(spark: SparkSession, path: str) -> str:
    """'absent', 'complete' or 'partial'."""
    if not path_exists(spark, path):
        return "absent"
    return "complete" if is_complete(spark, path) else "partial"


def read_stored(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """A stored table; raises when it is missing or only partly written."""
    state = table_state(spark, path)
    if state == "absent":
        raise FileNotFoundError(path)
    if state == "partial":
        raise PartialTableError(f"{path} exists but was not completely written")
    return spark.read.format(fmt).load(path)


def store(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, mode: str = "errorifexists",
          sort_within: list[str | Column] | None = None) -> DataFrame:
    """Write ``df`` as a table and return a scan of it, which cuts the lineage.

    The default mode refuses to replace an existing table; ``mode='overwrite'``
    replaces it (used for reports, which a rerun must replace, never append to).
    ``sort_within`` sorts each file's rows by those columns (no shuffle), so Parquet
    row-group statistics let later filters on them, such as a state prefix, skip most
    of every file.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.format(fmt).mode(mode).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def read_through(
    spark: SparkSession,
    path: str,
    build,
    fmt: str = DEFAULT_FORMAT,
    store_missing: bool = True,
    sort_within: list[str | Column] | None = None,
    rebuild_partial: bool = False,
) -> DataFrame:
    """The stored table at ``path`` if completely written, else ``build()``, stored.

    Freshness is not checked: a complete copy is returned even if its sources have
    changed since.  A partial copy raises instead of silently falling back to the raw
    rows, unless ``rebuild_partial`` (a run resumed after a stop), which rewrites it.
    """
    state = table_state(spark, path)
    if state == "complete":
        return spark.read.format(fmt).load(path)
    if state == "partial" and not rebuild_partial:
        raise PartialTableError(f"{path} exists but was not completely written")
    df = build()
    if not store_missing:
        return df
    mode = "overwrite" if state == "partial" else "errorifexists"
    return store(df, path, fmt, mode=mode, sort_within=sort_within)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir``) to storage every executor
    can reach.  Only a local-mode session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="areatiers-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def files_digest(frames: list[DataFrame]) -> str:
    """A digest of the files behind ``frames``: their paths, sizes and change times."""
    found = []
    for path in sorted({f for df in frames for f in df.inputFiles()}):
        spark = frames[0].sparkSession
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(path))
        status = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath)
        found.append((path, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(found).encode()).hexdigest()


def open_run(spark: SparkSession, out_dir: str, about: str, resume: bool) -> str:
    """The folder for one run's progress under ``out_dir``.

    ``about`` tells what the run computes and from which inputs.  A stopped run is taken up
    again only with ``resume``, and only if it was the latest one there and about the same.
    """
    latest = f"{out_dir}/latest_run"
    if resume and table_state(spark, latest) == "complete":
        last = spark.read.parquet(latest).first()
        if last["about"] == about:
            return f"{out_dir}/runs/{last['run']}"
    run = uuid.uuid4().hex[:12]
    store(spark.range(1, numPartitions=1).select(F.lit(about).alias("about"), F.lit(run).alias("run")), latest, mode="overwrite")
    return f"{out_dir}/runs/{run}"


def set_mark(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``, which says that a step is finished."""
    fs, jpath = file_system(spark, path)
    fs.create(jpath).close()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
