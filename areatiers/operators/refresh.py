"""Reports brought up to date with what a delivery adds and withdraws.

What is stored for a version tells how many offers hold each customer's tiers up, so a tier
can also fall when offers are withdrawn, without a look at the offers that stay.  A delivery
is a table of rows with a ``change`` of 1 (added) or -1 (withdrawn).  Only customers whom it
touches are counted again: their old counts go and their new ones come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, TierRules, count_columns
from areatiers.functions.quality import product_rank, scoped_rank
from areatiers.operators.counts import geo_rollup, tier_counts_by
from areatiers.operators.tiers import WEIGHT, rank_column
from areatiers.sources.stored import store, table_state


def delivery(previous: DataFrame, current: DataFrame) -> DataFrame:
    """The changes from one whole snapshot to the next; rows in both cancel out when summed."""
    return previous.withColumn("change", F.lit(-1)).unionByName(current.withColumn("change", F.lit(1)))


def _supports(rules: TierRules) -> list[str]:
    return [f"{rank_column(s)}_{r}" for s in rules.scopes for r in (1, 2)]


def _nonzero(columns: list[str]) -> Column:
    return reduce(Column.__or__, [F.col(c) != 0 for c in columns])


def _summed(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Sums of ``columns`` per key, without keys for which nothing is left."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns]).where(_nonzero(columns))


def offer_supports(offers: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per customer id, how many offers more or fewer reach each rank in each scope."""
    rank = product_rank(rules)
    reached = [F.when(scoped_rank(s, rank, rules) >= r, F.col("change")).otherwise(0).alias(f"{rank_column(s)}_{r}")
               for s in rules.scopes for r in (1, 2)]
    rows = offers.where(F.col("customer_id").isNotNull()).select("customer_id", *reached)
    return _summed(rows, ["customer_id"], _supports(rules))


def customer_rows(customers: DataFrame) -> DataFrame:
    """Per customer id and area code, how many rows more or fewer."""
    rows = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "GEOID", F.col("change").alias(WEIGHT))
    return _summed(rows, ["customer_id", "GEOID"], [WEIGHT])


def _counts(places: DataFrame, supports: DataFrame, rules: TierRules) -> DataFrame:
    """The 13 counts per area code of customer rows with their present ranks."""
    def rank(scope: str) -> Column:
        upper, lower = (F.coalesce(f"{rank_column(scope)}_{r}", F.lit(0)) > 0 for r in (2, 1))
        return F.when(upper, 2).when(lower, 1).otherwise(0)

    ranked = places.join(supports, "customer_id", "left").select(
        "customer_id", "GEOID", WEIGHT, *[rank(s).alias(rank_column(s)) for s in rules.scopes])
    return tier_counts_by(ranked, F.col("GEOID"), "GEOID", rules)


def refresh_reports(spark: SparkSession, store_dir: str, version: str, customers: DataFrame, offers: DataFrame,
                    baselines: DataFrame, since: str | None = None, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Every base row with its level's 13 counts in ``version``, and whether any ``changed``.

    ``customers`` and ``offers`` are the delivery that leads from the stored version ``since``
    (nothing, if None) to this one.  Both versions stay stored under ``store_dir``.  A version
    that is complete is returned as it is, so applying a delivery again changes nothing; one
    that a stop left partial is made again.
    """
    here, columns = f"{store_dir}/{version}", count_columns(rules.scopes)
    if table_state(spark, f"{here}/reports") == "complete":
        return spark.read.parquet(f"{here}/reports")
    supports = store(offer_supports(offers, rules), f"{here}/offer_changes", mode="overwrite")
    places = store(customer_rows(customers), f"{here}/customer_changes", mode="overwrite")
    if since is None:
        changes = counts = store(_counts(places, supports, rules), f"{here}/counts", mode="overwrite")
        store(supports, f"{here}/supports", mode="overwrite")
        store(places, f"{here}/places", mode="overwrite")
    else:
        old_supports, old_places, old_counts = (spark.read.parquet(f"{store_dir}/{since}/{name}") for name in ("supports", "places", "counts"))
        touched = store(supports.select("customer_id").union(places.select("customer_id")).distinct(), f"{here}/touched", mode="overwrite")
        supports = store(_summed(old_supports.unionByName(supports), ["customer_id"], _supports(rules)), f"{here}/supports", mode="overwrite")
        places = store(_summed(old_places.unionByName(places), ["customer_id", "GEOID"], [WEIGHT]), f"{here}/places", mode="overwrite")
        gone = _counts(old_places.join(touched, "customer_id", "left_semi"), old_supports, rules)
        come = _counts(places.join(touched, "customer_id", "left_semi"), supports, rules)
        gone = gone.select("GEOID", *[(-F.col(c)).alias(c) for c in columns])
        changes = store(_summed(gone.unionByName(come), ["GEOID"], columns), f"{here}/count_changes", mode="overwrite")
        counts = store(_summed(old_counts.unionByName(changes), ["GEOID"], columns), f"{here}/counts", mode="overwrite")

    rolled = geo_rollup(counts, columns).withColumnRenamed("area", "GEOID")
    moved = geo_rollup(changes, columns).where(_nonzero(columns)).select("level", F.col("area").alias("GEOID"), F.lit(True).alias("changed"))
    attributes = [c for c in baselines.columns if c not in ("level", "GEOID")]
    reports = baselines.join(rolled, ["level", "GEOID"], "left").join(moved, ["level", "GEOID"], "left").select(
        "level", "GEOID", *attributes, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns],
        F.coalesce("changed", F.lit(False)).alias("changed"))
    return store(reports, f"{here}/reports", mode="overwrite")
