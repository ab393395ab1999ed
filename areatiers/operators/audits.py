"""Data audits: rows the reports drop, duplicates, mismatches and malformed files.

Every audit is a join or a grouping with built-in expressions; rows are never
collected per key, so a key holding a large share of the rows is combined map-side
(aggregates) or split by adaptive execution (joins).
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.config import LEVELS, PRODUCT_COLUMNS, PRODUCT_FILE_COLUMNS
from areatiers.functions.geography import area, state_of
from areatiers.functions.time import utc_month
from areatiers.operators.joins import join_small_side


def _level_keys(customers: DataFrame, cols: list[str]) -> DataFrame:
    """Each customer row once per level, with its area at that level."""
    pairs = F.array(*[
        F.struct(F.lit(lvl).alias("level"), area("GEOID", lvl).alias("area")) for lvl in LEVELS
    ])
    return customers.select(*cols, F.explode(pairs).alias("_l")).select(
        "_l.level", "_l.area", *cols
    )


def customers_outside_base(customers: DataFrame, baselines: DataFrame) -> DataFrame:
    """Customer rows whose area has no base row at a level (or whose GEOID is null).

    The check runs on the distinct GEOIDs, a table the size of the set of areas: each
    is expanded once per level and anti-joined on (level, area) with the base areas.
    Only then are customer rows matched to the GEOIDs found outside, so customer rows
    are never multiplied by the number of levels before the join.
    """
    geoids = customers.select("GEOID").where(F.col("GEOID").isNotNull()).distinct()
    keyed = _level_keys(geoids, ["GEOID"])
    areas = baselines.select("level", F.col("GEOID").alias("area")).distinct()
    outside = keyed.join(areas, ["level", "area"], "left_anti").select("GEOID", "level")
    placed = customers.select("customer_id", "GEOID").join(outside, "GEOID", "inner")
    levels = F.array(*[F.lit(lvl) for lvl in LEVELS])
    unplaced = customers.where(F.col("GEOID").isNull()).select(
        "customer_id", "GEOID", F.explode(levels).alias("level"))
    return placed.unionByName(unplaced).select("level", "customer_id", "GEOID")


def orphan_products(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Product rows whose customer id is null or matches no customer row (exact text).

    The unmatched ids are found first among the distinct product ids (a partial
    aggregate); product rows are then matched to that set, broadcast when its counted
    size allows, so the full product table need not be shuffled by customer id.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    product_ids = products.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    unknown = product_ids.join(ids, "customer_id", "left_anti")
    matched = join_small_side(products, unknown, ["customer_id"], "left_semi")
    return matched.unionByName(products.where(F.col("customer_id").isNull())).select(*products.columns)


def product_block_mismatch(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Product rows of known customers recorded in a block none of its rows has.

    ``state_differs`` is true when the recorded block's state matches no state of the
    customer's rows; null when the block is null.  The check runs on the distinct
    (customer id, block) pairs of the products; product rows are then matched to the
    few mismatched pairs.
    """
    known = customers.where(F.col("customer_id").isNotNull())
    pairs = known.select("customer_id", F.col("GEOID").alias("block_geoid")).where(
        F.col("block_geoid").isNotNull()).distinct()
    ids = known.select("customer_id").distinct()
    states = known.select("customer_id", state_of("GEOID").alias("_state")).where(
        F.col("_state").isNotNull()).distinct().withColumn("_same_state", F.lit(True))
    product_pairs = products.select("customer_id", "block_geoid").where(F.col("customer_id").isNotNull()).distinct()
    off = (product_pairs.join(pairs, ["customer_id", "block_geoid"], "left_anti")
           .join(ids, "customer_id", "left_semi")
           .withColumn("_state", state_of("block_geoid"))
           .join(states, ["customer_id", "_state"], "left")
           .select("customer_id", "block_geoid",
                   F.when(F.col("block_geoid").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.col("_same_state").isNull()).alias("state_differs")))
    rows = products.select("business_id", "customer_id", "block_geoid", "source_file")
    off = off.select(F.col("customer_id").alias("_cid"), F.col("block_geoid").alias("_block"), "state_differs")
    matched = join_small_side(rows, off, F.col("customer_id").eqNullSafe(F.col("_cid"))
                              & F.col("block_geoid").eqNullSafe(F.col("_block")), "inner")
    return matched.select("business_id", "customer_id", "block_geoid", "source_file", "state_differs")


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids on two or more rows: row count, distinct GEOIDs, latest update."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("GEOID").alias("geoids"),
             F.max("updated_at").alias("last_updated"))
        .where(F.col("rows") >= 2)
    )


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows occurring two or more times (all columns compared, nulls equal) with their count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)


def resubmitted_product_rows(products: DataFrame) -> DataFrame:
    """Product content (eight columns) sent in two or more distinct files."""
    content = [c for c in PRODUCT_COLUMNS if c not in ("source_file", "received_at")]
    # Pre-reduce to one row per content and file, so the distinct count is a plain count.
    per_file = products.groupBy(*content, "source_file").agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    return (
        per_file.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("files"), F.min("_first").alias("first_received"),
             F.max("_last").alias("last_received"))
        .where(F.col("files") >= 2)
    )


def file_row_reconciliation(product_files: DataFrame, products: DataFrame) -> DataFrame:
    """Each product file's declared row count against the rows landed from it."""
    landed = products.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows"))
    manifest = product_files.select("source_file", "declared_rows", F.lit(True).alias("_listed"))
    joined = manifest.join(landed, "source_file", "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_file",
        F.col("declared_rows").cast("int").alias("declared_rows"),
        landed_rows.alias("landed_rows"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_manifest"),
        (F.col("declared_rows").cast("bigint") == landed_rows).alias("matches"),
    )


def product_header_check(product_files: DataFrame, declared: tuple[str, ...] = PRODUCT_FILE_COLUMNS) -> DataFrame:
    """Each file's header against the declared product columns (exact names)."""
    names = F.split(F.col("header"), ",", -1)
    decl = F.array(*[F.lit(c) for c in declared])
    unknown = F.filter(names, lambda x: ~F.array_contains(decl, x))
    missing = F.filter(decl, lambda x: ~F.array_contains(names, x))
    present_in_header_order = F.array_distinct(F.filter(names, lambda x: F.array_contains(decl, x)))
    present_in_declared_order = F.filter(decl, lambda x: F.array_contains(names, x))
    reordered = present_in_header_order != present_in_declared_order
    return product_files.select(
        "source_file",
        ((F.size(unknown) == 0) & (F.size(missing) == 0) & ~reordered).alias("header_ok"),
        unknown.alias("unknown_columns"),
        missing.alias("missing_columns"),
        reordered.alias("reordered"),
    )


def late_product_rows(products: DataFrame, days: int = 7) -> DataFrame:
    """Per business and month of receipt (UTC): rows, rows received over ``days`` late, max lag."""
    lag = F.unix_micros("received_at") - F.unix_micros("reported_at")
    month = utc_month("received_at")
    return (
        products.groupBy("business_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count(F.when(lag > F.lit(days * 86_400_000_000), 1)).alias("late"),
             F.floor(F.max(lag) / F.lit(3_600_000_000)).cast("bigint").alias("max_lag_hours"))
    )
