"""What changed between two data versions: customers, their tiers, and businesses' reach.

Both versions' rows are put together and grouped by key once, which serves as a full outer
join and combines repeated rows before anything is sent between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, TierRules
from areatiers.functions.geography import area
from areatiers.functions.quality import passes
from areatiers.operators.history import ranks_at_cutoffs
from areatiers.operators.tiers import tier_name

ABSENT = "Absent"


def both_versions(previous: DataFrame, current: DataFrame, *columns: str) -> DataFrame:
    """Rows of both versions with a customer id; ``now`` tells the current ones."""
    rows = previous.select(*columns, F.lit(False).alias("now")).unionByName(current.select(*columns, F.lit(True).alias("now")))
    return rows.where(F.col("customer_id").isNotNull()) if "customer_id" in columns else rows


def _any(condition: Column) -> Column:
    return F.coalesce(F.bool_or(condition), F.lit(False))


def customer_version_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """(customer_id, change, previous_geoids, current_geoids) of customers added, dropped or moved.

    Moved customers have other distinct area codes than before, null ones aside.  A version's
    codes are in text order, and null where it doesn't have the customer.
    """
    def codes(rows: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(rows, F.col("GEOID"))))

    now = F.col("now")
    per_id = both_versions(previous, current, "customer_id", "GEOID").groupBy("customer_id").agg(
        F.bool_or(~now).alias("was"), F.bool_or(now).alias("is"), codes(~now).alias("before"), codes(now).alias("after"))
    change = (F.when(~F.col("was"), "added").when(~F.col("is"), "dropped")
              .when(F.col("before") != F.col("after"), "moved"))
    return per_id.select("customer_id", change.alias("change"), F.when(F.col("was"), F.col("before")).alias("previous_geoids"),
                         F.when(F.col("is"), F.col("after")).alias("current_geoids")).where(F.col("change").isNotNull())


def tier_flows(previous_customers: DataFrame, current_customers: DataFrame, previous_products: DataFrame,
               current_products: DataFrame, level: str, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """(area, previous_tier, current_tier, customers): distinct customers by what they were and are.

    A customer who is in an area in one version only is Absent from it in the other.  Per area
    the flows add up to either version's distinct customers of each tier.
    """
    rules = TierRules(rules.lower, rules.upper, ("All",), rules.scope_codes)
    columns = ("customer_id", "product_model", "product_max_power", "product_min_power", "product_tier")
    offers = both_versions(previous_products, current_products, *columns)
    ranks = ranks_at_cutoffs(offers, {"before": ~F.col("now"), "after": F.col("now")}, rules)
    rows = both_versions(previous_customers, current_customers, "customer_id", "GEOID").where(F.col("GEOID").isNotNull())
    placed = rows.groupBy("customer_id", area("GEOID", level).alias("area")).agg(
        F.bool_or(~F.col("now")).alias("was"), F.bool_or(F.col("now")).alias("is"))

    def tier(there: str, rank: str) -> Column:
        return F.when(F.col(there), tier_name(F.coalesce(rank, F.lit(0)))).otherwise(ABSENT)

    return (placed.join(ranks, "customer_id", "left")
            .groupBy("area", tier("was", "rank_all_before").alias("previous_tier"), tier("is", "rank_all_after").alias("current_tier"))
            .agg(F.count(F.lit(1)).alias("customers")))


def business_version_diff(customers: DataFrame, previous: DataFrame, current: DataFrame,
                          rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per business of either version: the customers it reached and reaches, gained and lost.

    ``gold_gained`` and ``gold_lost`` count the same for offers passing the upper threshold.
    Businesses that reach no customer stay, with zeros.
    """
    columns = ("business_id", "customer_id", "product_max_power", "product_min_power", "product_tier")
    offers = previous.select(*columns, F.lit(False).alias("now")).unionByName(current.select(*columns, F.lit(True).alias("now")))
    now, gold = F.col("now"), F.coalesce(passes(rules.upper), F.lit(False))
    pairs = offers.groupBy("business_id", "customer_id").agg(
        _any(~now).alias("was"), _any(now).alias("is"), _any(~now & gold).alias("was_gold"), _any(now & gold).alias("is_gold"))
    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))

    def count(condition: Column) -> Column:
        return F.count_if(F.col("known") & condition)

    was, is_, was_gold, is_gold = (F.col(c) for c in ("was", "is", "was_gold", "is_gold"))
    return pairs.join(known, "customer_id", "left").groupBy("business_id").agg(
        count(was).alias("previous_customers"), count(is_).alias("current_customers"), count(is_ & ~was).alias("gained"),
        count(was & ~is_).alias("lost"), count(is_gold & ~was_gold).alias("gold_gained"), count(was_gold & ~is_gold).alias("gold_lost"))
