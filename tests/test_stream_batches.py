"""How many landed files the streams take into one micro-batch."""

import os

import pytest
from pyspark.sql import functions as F

from areatiers.streaming.arrivals import daily_arrivals_stream, late_product_counts_stream
from areatiers.streaming.common import PRODUCT_SCHEMA
from areatiers.streaming.ingest import ingest_products
from areatiers.streaming.tiers import block_tier_counts_stream

FILES = 70


@pytest.fixture
def landing(spark, scratch):
    """One row in each of many small files, made up for the test."""
    rows = spark.range(FILES).select(
        F.lit("b").alias("business_id"), F.concat(F.lit("c"), "id").alias("customer_id"), F.lit("010010201001000").alias("block_geoid"),
        *[F.lit(v).alias(c) for c, v in (("product_model", 1), ("product_max_power", 1000), ("product_min_power", 200), ("product_tier", 1))],
        *[F.lit("2026-01-02 00:00:00").cast("timestamp").alias(c) for c in ("reported_at", "received_at")],
        F.concat(F.lit("product_"), "id", F.lit(".csv")).alias("source_file"))
    rows.select(*PRODUCT_SCHEMA.names).repartition("source_file").write.partitionBy("source_file").parquet(f"{scratch}/landing")
    return f"{scratch}/landing"


def _batches(scratch):
    return len([f for f in os.listdir(f"{scratch}/checkpoint/commits") if f.isdigit()])


def test_small_files_are_ingested_together(spark, scratch, landing):
    table = ingest_products(spark, landing, f"{scratch}/table", f"{scratch}/checkpoint")
    assert table.select("source_file").distinct().count() == table.count() == FILES
    assert _batches(scratch) == 1


def test_small_files_are_counted_into_tiers_together(spark, scratch, landing):
    customers = spark.range(FILES + 1).select(F.concat(F.lit("c"), "id").alias("customer_id"), F.lit("010010201001000").alias("GEOID"))
    row = block_tier_counts_stream(spark, landing, customers, f"{scratch}/state", f"{scratch}/checkpoint").first()
    assert (row["TotalCustomers"], row["GoldCustomers"], row["BronzeCustomers"]) == (FILES + 1, FILES, 1)
    assert _batches(scratch) == 1


def test_small_files_are_summed_by_day_together(spark, scratch, landing):
    row = daily_arrivals_stream(spark, landing, f"{scratch}/state", f"{scratch}/checkpoint").first()
    assert (row["files"], row["rows"], row["late_rows"], row["businesses"]) == (FILES, FILES, 0, 1)
    # A stateful stream may end with a batch without files.
    assert _batches(scratch) <= 2 and len(os.listdir(f"{scratch}/checkpoint/sources/0")) <= 2


def test_small_files_are_checked_for_late_rows_together(spark, scratch, landing):
    days, progress = late_product_counts_stream(spark, landing, f"{scratch}/state", f"{scratch}/checkpoint")
    assert (days.first()["rows"], progress.first()["late_rows"]) == (FILES, 0)
    assert _batches(scratch) == 1
