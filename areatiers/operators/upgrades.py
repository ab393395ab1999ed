"""Which businesses to upgrade first: greedy choice of those that lift the most customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, TierRules
from areatiers.functions.quality import passes
from areatiers.sources.stored import fresh_dir, store

# Businesses whose gains the driver follows between full counts.
FOLLOWED = 64


def liftable_customers(customers: DataFrame, products: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """(business_id, customer_id): who would become Gold if the business's offers did.

    That is every customer who isn't Gold yet and has an offer of the business that passes
    the lower threshold.  Repeated offers and customer rows count once.
    """
    offers = products.where(F.col("customer_id").isNotNull())
    gold = offers.where(passes(rules.upper)).select("customer_id").distinct()
    reach = offers.where(passes(rules.lower)).select("business_id", "customer_id").distinct()
    return reach.join(customers.select("customer_id").distinct(), "customer_id", "left_semi").join(gold, "customer_id", "left_anti")


def upgrade_plan(reach: DataFrame, picks: int = 10) -> DataFrame:
    """(step, business_id, new_customers, total_customers): up to ``picks`` businesses in turn.

    Each is the one that lifts the most customers whom no earlier one lifts; ties go to the
    least id.  A business's gain never rises, so after one count of all, only the leading
    ones need new counts, for as long as the best of them stays above all others' old gain.
    The driver sees counts of up to ``FOLLOWED`` businesses at a time and no customers.
    """
    spark = reach.sparkSession
    # Sorted by business, so that a few businesses' customers are read without the others'.
    reach = store(reach.select("business_id", "customer_id").repartitionByRange("business_id", "customer_id"),
                  fresh_dir(spark, "reach"), sort_within=["business_id"])
    plan: list[tuple[int, str, int, int]] = []

    def gains(of: DataFrame, limit: int) -> list[tuple[str, int]]:
        """The greatest gains over customers that no pick lifts yet, greatest first."""
        if plan:
            lifted = reach.where(F.col("business_id").isin([p[1] for p in plan])).select("customer_id").distinct()
            of = of.join(lifted, "customer_id", "left_anti")
        counts = of.groupBy("business_id").agg(F.count(F.lit(1)).alias("gain"))
        return [tuple(r) for r in counts.orderBy(F.desc("gain"), "business_id").limit(limit).collect()]

    while len(plan) < picks:
        leading = gains(reach, FOLLOWED + 1)
        if not leading:
            break
        others = leading[FOLLOWED][1] if len(leading) > FOLLOWED else 0
        followed = [business for business, _ in leading[:FOLLOWED]]
        while leading:
            business, gain = leading[0]
            plan.append((len(plan) + 1, business, gain, gain + (plan[-1][3] if plan else 0)))
            if len(plan) == picks:
                break
            leading = gains(reach.where(F.col("business_id").isin(followed)), 1)
            if not leading or leading[0][1] <= others:
                break
    return spark.createDataFrame(plan, "step int, business_id string, new_customers long, total_customers long")
