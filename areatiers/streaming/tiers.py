"""Block-level tier counts kept current as product files arrive.

A customer's rank in a scope can only rise as products arrive, so each micro-batch
needs only the customers whose rank it raises.  Per batch:

1. reduce the batch's products to one rank row per customer (partial aggregate);
2. look up those ids' current ranks in the log of earlier raises (a semi join with
   the batch's ids, then a max per id) to find which ranks rise;
3. append the raises to the log, as the folder of this batch;
4. turn raises into count changes per block (a customer row leaves its old tier and
   joins its new one) and write them as version ``batch_id``.

The current counts are the first ones plus all changes.

The raise log holds at most two raises per customer and scope, however many batches
run, and a batch only appends to it.  A replayed batch after a stop rewrites its own
log folder and changes from the same earlier state, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, TIERS, TierRules, count_columns, scope_suffix
from areatiers.functions.geography import area
from areatiers.operators.tiers import product_ranks, rank_column
from areatiers.sources.stored import path_exists, read_through
from areatiers.streaming.common import (
    product_stream, read_changes, run_available, stream_session, write_version,
)


def customer_blocks(customers: DataFrame) -> DataFrame:
    """Customer rows reduced to (customer_id, block area, rows): what a raise changes.

    ``rows`` counts rows with a non-null id, so a null id's group holds 0 and only
    keeps its block present in the counts; rows with a null GEOID have no block.
    """
    return (customers.where(F.col("GEOID").isNotNull())
            .groupBy("customer_id", area("GEOID", "Blocks").alias("area"))
            .agg(F.count("customer_id").alias("rows")))


def initial_block_counts(blocks: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Counts before any product: every customer row is Bronze in every scope."""
    cols = count_columns(rules.scopes)
    total = F.sum("rows").cast("bigint")
    return blocks.groupBy("area").agg(*[
        (total if c == "TotalCustomers" or c.startswith("Bronze") else F.lit(0).cast("bigint")).alias(c)
        for c in cols
    ])


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:09d}"


def _current_ranks(spark: SparkSession, log_path: str, batch_id: int, ids: DataFrame, scopes: list[str]) -> DataFrame:
    """Ranks of ``ids`` from the raises logged by batches before ``batch_id``."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], "customer_id string, " + ", ".join(f"{c} int" for c in scopes))
    log = spark.read.parquet(log_path).where(F.col("batch") < batch_id)
    return (log.join(ids, "customer_id", "left_semi")
            .groupBy("customer_id").agg(*[F.max(c).alias(c) for c in scopes]))


def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, blocks: DataFrame,
                 state_dir: str, rules: TierRules) -> None:
    log_path = f"{state_dir}/raises"
    scopes = [rank_column(s) for s in rules.scopes]
    new = product_ranks(batch, rules).persist()
    try:
        old = _current_ranks(spark, log_path, batch_id, new.select("customer_id"), scopes) \
            .select("customer_id", *[F.col(c).alias(f"_old_{c}") for c in scopes])
        merged = new.join(old, "customer_id", "left").select(
            "customer_id",
            *[F.coalesce(F.col(f"_old_{c}"), F.lit(0)).alias(f"_old_{c}") for c in scopes],
            *[F.greatest(F.col(c), F.coalesce(F.col(f"_old_{c}"), F.lit(0))).alias(c) for c in scopes],
        )
        raised = merged.where(F.greatest(*[F.col(c) != F.col(f"_old_{c}") for c in scopes]))
        raised.select("customer_id", *scopes).write.mode("overwrite").parquet(_batch_dir(log_path, batch_id))
        raised = spark.read.parquet(_batch_dir(log_path, batch_id)).join(
            old, "customer_id", "left").select(
            "customer_id", *scopes,
            *[F.coalesce(F.col(f"_old_{c}"), F.lit(0)).alias(f"_old_{c}") for c in scopes])
        changes = raised.join(blocks, "customer_id", "inner")
        exprs = []
        for scope in rules.scopes:
            c = rank_column(scope)
            for r, tier in enumerate(TIERS):
                delta = F.when(F.col(c) == r, 1).otherwise(0) - F.when(F.col(f"_old_{c}") == r, 1).otherwise(0)
                exprs.append(F.sum(delta * F.col("rows")).alias(f"{tier}Customers{scope_suffix(scope)}"))
        deltas = changes.groupBy("area").agg(*exprs).withColumn("TotalCustomers", F.lit(0).cast("bigint"))
        write_version(deltas.select("area", *count_columns(rules.scopes)), f"{state_dir}/changes", batch_id)
    finally:
        new.unpersist()


def block_tier_counts_stream(spark: SparkSession, landing_dir: str, customers: DataFrame, state_dir: str,
                             checkpoint_dir: str, files_per_batch: int | None = None,
                             rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Consume landed product files and return the current block tier counts.

    ``customers`` are the actual customers (customer_id, GEOID); they are reduced once
    to (customer_id, block, rows) and stored under ``state_dir`` with the changes, so a
    micro-batch joins its few raised ids with that compact table.
    """
    blocks_path = f"{state_dir}/customer_blocks"
    read_through(spark, blocks_path, lambda: customer_blocks(customers), sort_within=["customer_id"])
    session = stream_session(spark)
    blocks = session.read.parquet(blocks_path)
    stream = product_stream(session, landing_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: _apply_batch(session, batch, batch_id, blocks, state_dir, rules)
    )
    run_available(writer, checkpoint_dir)
    counts = initial_block_counts(spark.read.parquet(blocks_path), rules)
    changes = read_changes(spark, f"{state_dir}/changes")
    if changes is None:
        return counts
    return counts.unionByName(changes).groupBy("area").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in count_columns(rules.scopes)])
