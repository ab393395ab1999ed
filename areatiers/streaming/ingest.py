"""Append landed product files to a stored product table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatiers.config import PRODUCT_COLUMNS
from areatiers.streaming.common import product_stream, run_available


def ingest_products(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Stream every landed product file into the Parquet table at ``table_dir``.

    Spark's file sink records each committed batch in the table's ``_spark_metadata``
    log and the source records consumed files in the checkpoint, so a restart resumes
    after the last committed file and readers never see a half-written batch.
    Returns the stored table.
    """
    stream = product_stream(spark, landing_dir, files_per_batch).select(*PRODUCT_COLUMNS)
    run_available(stream.writeStream.format("parquet").option("path", table_dir).outputMode("append"),
                  checkpoint_dir)
    return spark.read.parquet(table_dir)
