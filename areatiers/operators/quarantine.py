"""Row validation: tag each row with the reasons it is unfit, in a fixed order.

A valid row has an empty list.  Jobs split the tagged rows into a clean table and a
quarantine table; each split is a filter over the same scan, so nothing is cached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.config import LEVELS
from areatiers.functions.text import ascii_digits, decimal_text


def reasons(*checks: tuple[str, Column]) -> Column:
    """The names of the checks that fail (a null check counts as failing), in order."""
    tagged = F.array(*[F.when(F.coalesce(bad, F.lit(True)), F.lit(name)) for name, bad in checks])
    return F.filter(tagged, lambda x: x.isNotNull())


def bad_id(c: Column) -> Column:
    """Null, empty, or with leading or trailing white space."""
    return c.isNull() | (c == "") | c.rlike(r"^\s|\s\z")


def _bad_coordinate(c: Column, limit: int) -> Column:
    ok = decimal_text(c) & (F.abs(c.try_cast("double")) <= limit)
    return ~F.coalesce(ok, F.lit(False))


def customer_reasons(customers: DataFrame) -> DataFrame:
    """Customer rows with the reasons they are unfit: id, GEOID shape, coordinates, flag."""
    geoid_ok = F.coalesce(ascii_digits("GEOID", 15), F.lit(False))
    flag_ok = F.coalesce(F.col("customer_flag").isin("True", "False"), F.lit(False))
    return customers.withColumn("reasons", reasons(
        ("customer_id", bad_id(F.col("customer_id"))),
        ("GEOID", ~geoid_ok),
        ("coordinates", _bad_coordinate(F.col("latitude"), 90) | _bad_coordinate(F.col("longitude"), 180)),
        ("flag", ~flag_ok),
    ))


def product_reasons(products: DataFrame) -> DataFrame:
    """Product rows with the reasons they are unfit: id, block shape, model, power, warranty flag."""
    hi, lo = F.col("product_max_power"), F.col("product_min_power")
    block_ok = F.coalesce(ascii_digits("block_geoid", 15), F.lit(False))
    model_ok = F.coalesce(F.col("product_model").isin(1, 2, 4), F.lit(False))
    power_bad = hi.isNull() | lo.isNull() | (hi < 0) | (lo < 0) | (lo > hi)
    tier_ok = F.coalesce(F.col("product_tier").isin(0, 1), F.lit(False))
    return products.withColumn("reasons", reasons(
        ("customer_id", bad_id(F.col("customer_id"))),
        ("block_geoid", ~block_ok),
        ("product_model", ~model_ok),
        ("power", power_bad),
        ("product_tier", ~tier_ok),
    ))


def baseline_reasons(baselines: DataFrame) -> DataFrame:
    """Level name, code shape for the level, repeated (level, GEOID), numeric population.

    Repeats are found with a grouped count joined back on (level, GEOID), so a heavily
    repeated area is counted map-side rather than gathered into one window.
    """
    length = F.lit(None).cast("int")
    for lvl, n in LEVELS.items():
        length = F.when(F.col("level") == lvl, F.lit(n)).otherwise(length)
    geoid_ok = F.coalesce(
        ascii_digits("GEOID") & (F.length("GEOID") == length), F.lit(False)
    )
    copies = baselines.groupBy("level", "GEOID").agg(F.count(F.lit(1)).alias("_copies"))
    joined = baselines.select("GEOID", "level", "Population").join(
        copies, ["level", "GEOID"], "left"
    )
    return joined.select("GEOID", "level", reasons(
        ("level", ~F.col("level").isin(*LEVELS)),
        ("GEOID", ~geoid_ok),
        ("repeated", F.col("_copies") > 1),
        ("Population", ~F.coalesce(ascii_digits("Population"), F.lit(False))),
    ).alias("reasons"))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Tagged rows with no reason, without the reasons column."""
    return tagged.where(F.size("reasons") == 0).drop("reasons")


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Tagged rows with at least one reason."""
    return tagged.where(F.size("reasons") > 0)
