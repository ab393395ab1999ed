"""Customers' areas and offers kept together, arranged by customer.

A table arranged by customer id is stored in buckets that Spark knows of, so that later joins
by customer id read it in place and move only the other side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.config import DEFAULT_RULES, TierRules
from areatiers.operators.counts import tier_counts_by
from areatiers.operators.tiers import WEIGHT, rank_column

OFFER = ("business_id", "block_geoid", "product_model", "product_max_power", "product_min_power", "product_tier")


def offer_profiles(customers: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, places, offers) of every distinct non-null customer id.

    ``places`` has each area code with its number of customer rows, ``offers`` each distinct
    offer; both are sorted, and empty where there are none.
    """
    rows = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "GEOID").agg(F.count(F.lit(1)).alias("customer_rows"))
    place = F.when(F.col("GEOID").isNotNull(), F.struct("GEOID", "customer_rows"))
    places = rows.groupBy("customer_id").agg(F.sort_array(F.collect_list(place)).alias("places"))
    offers = (products.where(F.col("customer_id").isNotNull()).select("customer_id", *OFFER).distinct()
              .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(*OFFER))).alias("offers")))
    none = F.array().cast(offers.schema["offers"].dataType)
    return places.join(offers, "customer_id", "left").select("customer_id", "places", F.coalesce("offers", none).alias("offers"))


def store_by_customer(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """``df`` stored at ``path`` as the catalogue's ``table``, in ``buckets`` by customer id."""
    (df.repartition(buckets, "customer_id").write.bucketBy(buckets, "customer_id").sortBy("customer_id")
     .option("path", path).mode("overwrite").saveAsTable(table))
    return df.sparkSession.table(table)


def counts_of_profiles(profiles: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """The 13 counts per area code from stored profiles alone."""
    def rank(scope: str) -> Column:
        code = rules.scope_codes[scope]

        def some(threshold) -> Column:
            return F.exists("offers", lambda o: F.coalesce(
                (o["product_tier"] == 1) & (o["product_max_power"] >= threshold.max_power)
                & (o["product_min_power"] >= threshold.min_power) & (F.lit(True) if code is None else o["product_model"] == code), F.lit(False)))

        return F.when(some(rules.upper), 2).when(some(rules.lower), 1).otherwise(0)

    ranked = profiles.select("customer_id", F.explode("places").alias("place"), *[rank(s).alias(rank_column(s)) for s in rules.scopes])
    ranked = ranked.select("customer_id", "place.GEOID", F.col("place.customer_rows").alias(WEIGHT), *[rank_column(s) for s in rules.scopes])
    return tier_counts_by(ranked, F.col("GEOID"), "GEOID", rules)
