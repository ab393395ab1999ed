"""Repair of damaged keys, so that reports count each customer once, where they live now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.config import CUSTOMER_FLAG
from areatiers.functions.text import ascii_digits
from areatiers.operators.quarantine import reasons

AREA_DIGITS = 15


def with_repaired_keys(customers: DataFrame) -> DataFrame:
    """Customer rows, unchanged, with the ``reasons`` why they can't be used and their ``repaired``
    keys: spaces around ids and area codes dropped, and a lost leading zero put back."""
    geoid = F.trim("GEOID")
    geoid = F.when(ascii_digits(geoid, AREA_DIGITS - 1), F.concat(F.lit("0"), geoid)).otherwise(geoid)
    repaired = customers.withColumn("repaired", F.struct(F.trim("customer_id").alias("customer_id"), geoid.alias("GEOID")))
    return repaired.withColumn("reasons", reasons(("customer_id", F.col("repaired.customer_id") == ""),
                                                  ("GEOID", ~ascii_digits("repaired.GEOID", AREA_DIGITS))))


def unusable_rows(repaired: DataFrame) -> DataFrame:
    """The rows for quarantine as they landed, each with its ``reasons``."""
    return repaired.where(F.size("reasons") > 0).drop("repaired")


def current_customers(repaired: DataFrame) -> DataFrame:
    """(customer_id, GEOID) of usable rows: one per id, its latest, if that is an actual customer.

    Ties go to the greatest area code, then flag.  A customer whose latest row is a prospect's
    has left and isn't counted at an older address.
    """
    rows = repaired.where(F.size("reasons") == 0).select("repaired.*", "updated_at", "customer_flag")
    latest = rows.groupBy("customer_id").agg(F.max(F.struct("updated_at", "GEOID", "customer_flag")).alias("latest"))
    return latest.where(F.col("latest.customer_flag") == CUSTOMER_FLAG).select("customer_id", "latest.GEOID")


def with_trimmed_ids(products: DataFrame) -> DataFrame:
    """Product rows with the spaces around their customer id dropped."""
    return products.withColumn("customer_id", F.trim("customer_id"))
