"""Approximate answers in one pass: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.functions.geography import area


def approx_customers_per_county(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customer ids per county, by HyperLogLog++ with relative error ``rsd``.

    The sketch is merged map-side, so the shuffle carries one sketch per county and
    map task whatever the number of ids.
    """
    return (customers.where(F.col("GEOID").isNotNull())
            .groupBy(area("GEOID", "Counties").alias("county"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_est")))


def approx_power_quantiles(products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of maximum power per model, within 1/accuracy of the rank."""
    q = F.percentile_approx("product_max_power", [0.5, 0.9, 0.99], accuracy)
    return (products.where(F.col("product_model").isNotNull())
            .groupBy("product_model")
            .agg(F.count("product_max_power").alias("values"), q.alias("_q"))
            .select("product_model", "values",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_businesses(products: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of all product rows, with their counts.

    Counting per business combines map-side, so one pass and one small shuffle give
    exact counts, well inside any error bound an approximate sketch would allow.  The
    overall row count is a scalar subquery over that small aggregate.
    """
    per = products.groupBy("business_id").agg(F.count(F.lit(1)).alias("rows_est"))
    total = per.select(F.sum("rows_est")).scalar()
    return (per.where(F.col("rows_est") >= F.lit(min_share) * total)
            .select("business_id", "rows_est", (F.col("rows_est") / total).cast("double").alias("share_est")))
