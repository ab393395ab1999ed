"""Customer tiers from product quality.

Per model scope a customer is Gold when some product row with its id passes the upper
threshold, Silver when some row passes only the lower one, and Bronze otherwise
(including customers with no product at all).

The tier is computed once for all scopes: product rows that pass the lower threshold
are reduced to one row per customer holding the best rank per scope (a partial
aggregate, so a customer with very many rows is combined map-side before the
shuffle), and customers are then matched to it with a single left join.  This equals
the per-tier semi and anti joins because the thresholds are nested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, TIERS, TierRules, check_scope
from areatiers.functions.quality import in_scope, passes, scoped_rank
from areatiers.sources.stored import fresh_dir, store


def rank_column(scope: str) -> str:
    """The column holding a scope's rank: ``rank_all``, ``rank_c`` ..."""
    return f"rank_{scope.lower()}"


def quality_slice(products: DataFrame, threshold: str, scope: str = "All",
                  rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Product rows passing ``threshold`` ('Lower' or 'Upper') within ``scope``."""
    check_scope(scope, rules)
    return products.where(passes(rules.threshold(threshold)) & in_scope(scope, rules))


def product_ranks(products: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """One row per customer id with a product passing the lower threshold.

    Columns: customer_id and ``rank_<scope>`` per scope (2 upper, 1 lower, 0 none in
    that scope).  Rows failing the lower threshold cannot raise any rank, so they are
    filtered out in the scan (the predicate is pushed to Parquet).
    """
    rank = F.when(passes(rules.upper), F.lit(2)).otherwise(F.lit(1))
    return (
        products
        .where(F.col("customer_id").isNotNull() & passes(rules.lower))
        .groupBy("customer_id")
        .agg(*[F.max(scoped_rank(s, rank, rules)).alias(rank_column(s)) for s in rules.scopes])
    )


def classify(customers: DataFrame, products: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Customer rows with their rank per scope (0 Bronze, 1 Silver, 2 Gold).

    Every input row is kept, repeats and null ids included; a null id matches nothing.
    """
    ranks = product_ranks(products, rules)
    joined = customers.join(ranks, on="customer_id", how="left")
    return joined.select(
        *[c for c in customers.columns],
        *[F.coalesce(F.col(rank_column(s)), F.lit(0)).alias(rank_column(s)) for s in rules.scopes],
    )


# Number of customer rows with a non-null id that one weighted row stands for.
WEIGHT = "_rows"


def customer_weights(customers: DataFrame, keys: tuple[str, ...] = ("GEOID",)) -> DataFrame:
    """Customer rows collapsed to one row per (customer_id, keys) with their row count.

    Counting is ``count(customer_id)``, so repeated rows only add to the weight; the
    partial aggregate collapses them map-side, so a customer id repeated on a large
    share of the rows reaches the classification join as one row per area, not as
    one task's worth of copies.  A null id's group keeps its area with weight 0.
    """
    return customers.groupBy("customer_id", *keys).agg(F.count("customer_id").alias(WEIGHT))


def with_ranks(customers: DataFrame, ranks: DataFrame) -> DataFrame:
    """Customer rows (customer_id, GEOID) left-joined with a per-customer table, row by row.

    The ranks are stored first, so both sides of the join are plain scans: Spark broadcasts
    a small rank table and otherwise splits the rows of a heavily repeated id over tasks.
    Rows with a null id match nothing and are added without taking part in the join.
    """
    ranks = store(ranks, fresh_dir(customers.sparkSession, "customer-ranks"))
    rows = customers.select("customer_id", "GEOID")
    matched = rows.where(F.col("customer_id").isNotNull()).join(ranks, "customer_id", "left")
    return matched.unionByName(rows.where(F.col("customer_id").isNull()), allowMissingColumns=True)


def classify_weighted(customers: DataFrame, products: DataFrame, rules: TierRules = DEFAULT_RULES,
                      keys: tuple[str, ...] = ("GEOID",)) -> DataFrame:
    """:func:`classify` over :func:`customer_weights`: for counting, not for listing rows."""
    return classify(customer_weights(customers, keys), products, rules)


def customer_tier_ranks(customers: DataFrame, products: DataFrame,
                        rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct non-null customer id with its rank in each scope."""
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return classify(ids, products, rules)


def tier_name(rank: F.Column) -> F.Column:
    """The tier label of a rank: 0 Bronze, 1 Silver, 2 Gold."""
    return F.when(rank == 2, F.lit(TIERS[2])).when(rank == 1, F.lit(TIERS[1])).otherwise(F.lit(TIERS[0]))


def customers_of_tier(customers: DataFrame, products: DataFrame, tier: str, scope: str = "All",
                      rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Customer rows (customer_id, GEOID) whose tier within ``scope`` is ``tier``.

    Bronze keeps rows with null ids, which match no product; Silver and Gold never do.
    """
    check_scope(scope, rules)
    rank = F.coalesce(F.col(rank_column(scope)), F.lit(0))
    return with_ranks(customers, product_ranks(products, rules)).where(rank == TIERS.index(tier)).select("customer_id", "GEOID")
