"""Tier counts that can be published without describing just a few homes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.config import LEVELS
from areatiers.functions.geography import area
from areatiers.sources.stored import fresh_dir, store

COUNTS = ("customers", "bronze", "silver", "gold")


def finest_areas(ranked: DataFrame, least: int) -> DataFrame:
    """(level, area, customers, bronze, silver, gold): areas with at least ``least`` customers.

    ``ranked`` has one row per customer: GEOID, and rank_all (0 Bronze, 1 Silver, 2 Gold).
    Customers count in the finest area that has enough of them.  Those of smaller areas wait and
    count together in the next larger one, and who is left at the end isn't published.  After
    the first count only areas are moved, not customers.
    """
    tiers = [F.count_if(F.col("rank_all") == rank).alias(name) for rank, name in enumerate(COUNTS[1:])]
    waiting = ranked.groupBy("GEOID").agg(F.count(F.lit(1)).alias("customers"), *tiers)
    published = []
    for level in LEVELS:
        counts = waiting.groupBy(area("GEOID", level).alias("GEOID")).agg(*[F.sum(c).alias(c) for c in COUNTS])
        counts = store(counts, fresh_dir(ranked.sparkSession, "area-counts"))
        published.append(counts.where(F.col("customers") >= least).select(F.lit(level).alias("level"), F.col("GEOID").alias("area"), *COUNTS))
        waiting = counts.where(F.col("customers") < least)
    return reduce(DataFrame.unionByName, published)
