"""Groups of ids that links join, directly or through other ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.sources.stored import fresh_dir, store


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group): for each id in ``links`` (a, b), the least id that it is joined with.

    Links are rewired in rounds until every id points straight at the least one.  First each
    id's greater neighbours move to its least neighbour, then its lesser ones do.  A chain's
    length falls by a share in every round, so long chains take few rounds.  Links are always
    joined with one row per id, so the many links of one id can be split over tasks.  Rounds
    are stored: after the loss of an executor, only the current one is repeated.

    Links with a null end and links of an id with itself join nothing.
    """
    spark = links.sparkSession

    def keep(pairs: DataFrame) -> DataFrame:
        return store(pairs.distinct(), fresh_dir(spark, "links"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "group"))).first())

    links = links.where("a <> b")
    links = keep(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("group")))
    before, now = None, state(links)
    while now != before:
        ends = links.unionByName(links.select(F.col("group").alias("id"), F.col("id").alias("group")))
        least = ends.groupBy("id").agg(F.least(F.col("id"), F.min("group")).alias("least")).withColumnRenamed("id", "group")
        links = keep(links.join(least, "group").select("id", F.col("least").alias("group")))
        least = links.groupBy("id").agg(F.min("group").alias("least"))
        moved = links.join(least, "id")
        links = keep(moved.select("id", F.col("least").alias("group"))
                     .unionByName(moved.where("`group` > least").select(F.col("group").alias("id"), F.col("least").alias("group"))))
        before, now = now, state(links)
    return links.unionByName(links.select(F.col("group").alias("id"), "group").distinct())
