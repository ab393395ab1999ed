"""Stream sources and the versioned state shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from areatiers.sources.versioned import version_dir, versions

# Bytes of landed files in a micro-batch.  Each batch costs about a second whatever it holds, so
# many small files go together.
BATCH_BYTES = 128 * 1024 * 1024

PRODUCT_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("block_geoid", T.StringType()),
    T.StructField("product_model", T.IntegerType()),
    T.StructField("product_max_power", T.IntegerType()),
    T.StructField("product_min_power", T.IntegerType()),
    T.StructField("product_tier", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("GEOID", T.StringType()),
    T.StructField("customer_flag", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


def stream_session(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """A session of its own for a stream, sized for micro-batches.

    A micro-batch holds a few files, far less than the whole input the caller's shuffle
    settings are sized for, so its shuffles use ``shuffle_partitions`` (by default the
    cluster's default parallelism).  The count is also fixed into the checkpoint of
    any stateful operator at its first start.  The caller's settings are untouched.
    """
    session = spark.newSession()
    n = shuffle_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(max(1, int(n))))
    return session


def _sized(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def product_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed product files as a stream, oldest file first.

    A landed file holds the rows of one or more product files.  Their names are in its column
    ``source_file``, or in that of its folder, ``source_file=<name>``.  A micro-batch takes
    ``files_per_batch`` landed files, or by default as many as make up ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(PRODUCT_SCHEMA).option("latestFirst", False)
    return _sized(reader, files_per_batch).parquet(landing_dir)


def customer_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed customer files as a stream, in micro-batches as in :func:`product_stream`."""
    return _sized(spark.readStream.schema(CUSTOMER_SCHEMA), files_per_batch).parquet(landing_dir)


def run_available(writer, checkpoint_dir: str) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_before(spark: SparkSession, path: str, version: int) -> int | None:
    """The highest completely written version of ``path`` below ``version``."""
    done = [v for v in versions(spark, path) if v < version]
    return done[-1] if done else None


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(version_dir(path, version))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_dir(path, version))


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    v = latest_before(spark, path, 1 << 62)
    return None if v is None else read_version(spark, path, v)


def read_changes(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all versions together, for batches that each write what they change."""
    done = versions(spark, path)
    return spark.read.parquet(*[version_dir(path, v) for v in done]) if done else None
