"""Merge arriving customer rows into the current customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatiers.sources.versioned import read_current, upsert_latest
from areatiers.streaming.common import customer_stream, run_available, stream_session


def customer_upsert_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Upsert each micro-batch of customer rows into ``table_dir`` keyed by customer id.

    The newest row per id wins (ties broken on the other columns), so the table does
    not depend on arrival order; batch ``n`` writes version ``n`` of the table, so a
    replayed batch rewrites it rather than applying twice.
    """
    session = stream_session(spark)
    writer = customer_stream(session, landing_dir, files_per_batch).writeStream.foreachBatch(
        lambda batch, batch_id: upsert_latest(session, batch, table_dir, version=batch_id)
    )
    run_available(writer, checkpoint_dir)
    current = read_current(spark, table_dir)
    return spark.createDataFrame([], customer_stream(session, landing_dir, files_per_batch).schema) if current is None else current
