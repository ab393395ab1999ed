"""Customer counts per area: the total and three tiers per model scope.

Counts are ``count(customer_id)``: a repeated customer row counts again and a null id
never counts.  Counts are additive, so the counts of any level are sums of the counts
per full GEOID; jobs that report several levels aggregate the classified customers
once per GEOID and roll that small table up, instead of reclassifying per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.config import (
    DEFAULT_RULES, LEVELS, TIERS, TierRules, count_columns, scope_suffix,
)
from areatiers.functions.geography import area
from areatiers.operators.tiers import WEIGHT, classify_weighted, rank_column


def count_rows(classified: DataFrame, condition: Column | None = None) -> Column:
    """Customer rows with a non-null id (meeting ``condition``), as a bigint aggregate.

    Over weighted rows (see :func:`~areatiers.operators.tiers.customer_weights`) this
    sums the weights; over plain customer rows it counts ids.
    """
    if WEIGHT in classified.columns:
        w = F.col(WEIGHT) if condition is None else F.when(condition, F.col(WEIGHT)).otherwise(F.lit(0))
        return F.coalesce(F.sum(w), F.lit(0)).cast("bigint")
    cid = F.col("customer_id")
    return F.count(cid if condition is None else F.when(condition, cid))


def _count_exprs(classified: DataFrame, rules: TierRules = DEFAULT_RULES) -> list[Column]:
    exprs = [count_rows(classified).alias("TotalCustomers")]
    for scope in rules.scopes:
        rank = F.col(rank_column(scope))
        for r, tier in enumerate(TIERS):
            exprs.append(count_rows(classified, rank == r).alias(f"{tier}Customers{scope_suffix(scope)}"))
    return exprs


def tier_counts_by(classified: DataFrame, key: Column, name: str = "area",
                   rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """The 13 counts per value of ``key`` over classified (plain or weighted) customer rows."""
    return classified.groupBy(key.alias(name)).agg(*_count_exprs(classified, rules))


def model_tier_matrix(customers: DataFrame, products: DataFrame, level: str,
                      rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per area at ``level`` (null area included) the total and 12 scope-by-tier counts."""
    classified = classify_weighted(customers, products, rules)
    return tier_counts_by(classified, area("GEOID", level), "area", rules)


def geoid_counts(customers: DataFrame, products: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """The 13 counts per full GEOID (null included): the table every level rolls up from."""
    classified = classify_weighted(customers, products, rules)
    return tier_counts_by(classified, F.col("GEOID"), "GEOID", rules)


def roll_up(counts: DataFrame, level: str, key: str = "GEOID", name: str = "area",
            columns: list[str] | None = None) -> DataFrame:
    """Sum per-GEOID counts to the areas of ``level``."""
    columns = columns or count_columns()
    return counts.groupBy(area(key, level).alias(name)).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in columns]
    )


def geo_rollup(counts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Counts at all five levels in one stacked table (level, area, counts).

    One grouping-sets aggregate over the per-GEOID table: Spark expands each row once
    per level before the partial aggregate, so the rollup is a single shuffle.
    Keys that are null are left out.
    """
    columns = columns or count_columns()
    base = counts.where(F.col("GEOID").isNotNull()).select(
        *[area("GEOID", lvl).alias(f"_k{i}") for i, lvl in enumerate(LEVELS)], *columns,
    )
    keys = [F.col(f"_k{i}") for i in range(len(LEVELS))]
    agg = base.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id(*keys).alias("_gid"), *[F.sum(c).cast("bigint").alias(c) for c in columns]
    )
    # grouping_id sets a bit for every key not grouped; exactly one key is grouped per set.
    n = len(LEVELS)
    level_col = F.lit(None).cast("string")
    area_col = F.lit(None).cast("string")
    for i, lvl in enumerate(LEVELS):
        only_i = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        level_col = F.when(F.col("_gid") == only_i, F.lit(lvl)).otherwise(level_col)
        area_col = F.when(F.col("_gid") == only_i, F.col(f"_k{i}")).otherwise(area_col)
    return agg.select(level_col.alias("level"), area_col.alias("area"), *columns)


def total_customers(customers: DataFrame, level: str) -> DataFrame:
    """Customer rows with a non-null id per area at ``level`` (null area included)."""
    return customers.groupBy(area("GEOID", level).alias("area")).agg(
        F.count("customer_id").alias("TotalCustomers")
    )


def distinct_geographies(customers: DataFrame, level: str) -> DataFrame:
    """Areas at ``level`` holding at least one customer row (null area once, if any)."""
    return customers.select(area("GEOID", level).alias("area")).distinct()


def tier_counts(customers: DataFrame, products: DataFrame, level: str, scope: str, tier: str,
                rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Customers of one tier in one scope per area, over areas holding rows of that tier."""
    rank = TIERS.index(tier)
    classified = classify_weighted(customers, products, rules)
    return (
        classified.where(F.col(rank_column(scope)) == rank)
        .groupBy(area("GEOID", level).alias("area"))
        .agg(count_rows(classified).alias("customers"))
    )


def model_serving(customers: DataFrame, products: DataFrame, level: str, scope: str = "All",
                  rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Bronze, Silver and Gold customer counts per area at ``level`` for one scope.

    Columns are named as in the report (``BronzeCustomers{label}`` ...), so several
    scopes can be joined side by side; the wide report computes all scopes at once.
    """
    rank = F.col(rank_column(scope))
    classified = classify_weighted(customers, products, rules)
    return classified.groupBy(area("GEOID", level).alias("area")).agg(
        *[count_rows(classified, rank == r).alias(f"{tier}Customers{scope_suffix(scope)}")
          for r, tier in enumerate(TIERS)]
    )
