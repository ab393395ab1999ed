"""A Spark session configured for the report jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins from measured sizes
# (broadcasting only sides it has measured to be small), coalesces small shuffle
# partitions and splits skewed ones; times are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "areatiers",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes of input per shuffle partition when sizing from the input.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total bytes under ``paths`` (folders or globs), from file-system metadata only."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
    total = 0
    for p in paths:
        jpath = hadoop_path(p)
        fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
        matches = fs.globStatus(jpath) or []
        for status in matches:
            total += fs.getContentSummary(status.getPath()).getLength()
    return int(total)


def size_shuffle_partitions(spark: SparkSession, total_bytes: int,
                            target_bytes: int = TARGET_PARTITION_BYTES,
                            low: int = 200) -> int:
    """Set the initial shuffle partition count from the input size.

    Adaptive execution coalesces partitions that turn out small, so the initial count
    only needs to be large enough that no partition outgrows executor memory: one per
    ``target_bytes`` of input, and at least ``low``.
    """
    n = max(low, -(-total_bytes // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return n
