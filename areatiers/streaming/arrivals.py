"""Daily summaries of arriving product files: event-time counts with a watermark, and
landing volumes per day of receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areatiers.functions.time import utc_day
from areatiers.streaming.common import (
    latest_before, product_stream, read_changes, read_latest, read_version, run_available, stream_session, write_version,
)

DAY_MICROS = 86_400_000_000


def _late_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, delay_days: int) -> None:
    days_path, progress_path = f"{state_dir}/days", f"{state_dir}/progress"
    prev_v = latest_before(spark, progress_path, batch_id)
    if prev_v is None:
        prev_days = spark.createDataFrame([], "day date, rows bigint")
        max_reported, late_rows = None, 0
    else:
        prev_days = read_version(spark, days_path, prev_v)
        # The progress table holds exactly one row.
        row = read_version(spark, progress_path, prev_v).first()
        max_reported, late_rows = row["max_reported"], row["late_rows"]
    # A batch may hold several files.  Each file's watermark is the latest event time
    # of every earlier file (earlier batches and earlier files of this batch) minus the
    # delay.  The per-file table has one row per file of the batch, so it is broadcast.
    earlier = Window.orderBy("_received", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (batch.groupBy("source_file")
             .agg(F.min("received_at").alias("_received"), F.max("reported_at").alias("_file_max"))
             .withColumn("_prev_max", F.greatest(F.max("_file_max").over(earlier),
                                                 F.lit(max_reported).cast("timestamp")))
             .select("source_file", F.timestamp_micros(F.unix_micros("_prev_max") - F.lit(delay_days * DAY_MICROS)).alias("_mark")))
    tagged = batch.select("source_file", "reported_at").join(F.broadcast(files), "source_file", "left").select(
        "reported_at", F.coalesce(F.col("reported_at") < F.col("_mark"), F.lit(False)).alias("_late")
    ).persist()
    try:
        on_time = tagged.where(~F.col("_late")).groupBy(utc_day("reported_at").alias("day")) \
            .agg(F.count(F.lit(1)).alias("rows"))
        days = prev_days.unionByName(on_time).groupBy("day").agg(F.sum("rows").cast("bigint").alias("rows"))
        progress = tagged.agg(
            F.greatest(F.max("reported_at"), F.lit(max_reported).cast("timestamp")).alias("max_reported"),
            (F.count(F.when(F.col("_late"), 1)) + F.lit(late_rows)).cast("bigint").alias("late_rows"),
        )
        write_version(days, days_path, batch_id)
        write_version(progress.coalesce(1), progress_path, batch_id)
    finally:
        tagged.unpersist()


def late_product_counts_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                               delay_days: int = 7, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily on-time product rows by UTC day of ``reported_at``, with a watermark.

    Files are consumed in landing order, many per micro-batch.  A
    file's watermark is the greatest ``reported_at`` of all earlier files minus
    ``delay_days``; its rows reported before that are late and only counted apart.
    The result does not depend on how files are grouped into batches.  Returns (day
    counts, progress with the number of late rows dropped).
    """
    session = stream_session(spark)
    writer = product_stream(session, landing_dir, files_per_batch).writeStream.foreachBatch(
        lambda batch, batch_id: _late_batch(session, batch, batch_id, state_dir, delay_days)
    )
    run_available(writer, checkpoint_dir)
    days = read_latest(spark, f"{state_dir}/days")
    progress = read_latest(spark, f"{state_dir}/progress")
    if days is None:
        days = spark.createDataFrame([], "day date, rows bigint")
    return days, progress


def daily_arrivals_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                          delay_days: int = 7, files_per_batch: int | None = None, state_partitions: int = 8) -> DataFrame:
    """Per UTC day of receipt: files, rows, rows received over ``delay_days`` late, businesses.

    A streaming aggregate keyed by (day, file, business) keeps its state in the
    checkpoint; there is one key per landed file, so the state stays small and is held
    in ``state_partitions`` partitions (fixed at the first start of the checkpoint).
    Each batch writes the keys it changed with their new counts.  Counts only grow, so a
    key's greatest ones are current, and the per-day distinct counts follow exactly.
    """
    session = stream_session(spark, state_partitions)
    lag = F.unix_micros("received_at") - F.unix_micros("reported_at")
    per_file = (product_stream(session, landing_dir, files_per_batch)
                .groupBy(utc_day("received_at").alias("day"), "source_file", "business_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count(F.when(lag > F.lit(delay_days * DAY_MICROS), 1)).alias("late_rows")))
    writer = per_file.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_version(batch, f"{state_dir}/per_file", batch_id)
    )
    run_available(writer, checkpoint_dir)
    changes = read_changes(spark, f"{state_dir}/per_file")
    if changes is None:
        return spark.createDataFrame([], "day date, files bigint, rows bigint, late_rows bigint, businesses bigint")
    current = (changes.groupBy("day", "source_file", "business_id")
               .agg(F.max("rows").alias("rows"), F.max("late_rows").alias("late_rows")))
    return current.groupBy("day").agg(
        F.countDistinct("source_file").alias("files"), F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"), F.countDistinct("business_id").alias("businesses"),
    )
