"""Row selection and typing of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.config import CUSTOMER_FLAG, PRODUCT_REPORT_COLUMNS, level_length
from areatiers.functions.geography import area, in_state, normalize_state
from areatiers.functions.text import number_or_nan


def actual_customers(customers: DataFrame) -> DataFrame:
    """Rows flagged exactly 'True'; 'true', ' True', '1' and null are prospects."""
    return customers.where(F.col("customer_flag") == CUSTOMER_FLAG)


def customer_cast(customers: DataFrame) -> DataFrame:
    """Ids and area codes stay text; coordinates become 32-bit floats (null if not numbers)."""
    return customers.select(
        "customer_id",
        number_or_nan("latitude").alias("latitude"),
        number_or_nan("longitude").alias("longitude"),
        "GEOID",
    )


def customers_in_state(customers: DataFrame, state: str | int) -> DataFrame:
    """Customer rows whose GEOID starts with the state code; 'All' keeps every row."""
    if str(state) == "All":
        return customers
    return customers.where(in_state("GEOID", state))


def products_in_state(products: DataFrame, state: str | int) -> DataFrame:
    """Product rows whose recorded block starts with the state code; 'All' keeps all.

    A customer's product recorded in another state is dropped, so a single-state run
    can classify a customer lower than the national run does.
    """
    if str(state) == "All":
        return products
    return products.where(in_state("block_geoid", state))


def report_products(products: DataFrame) -> DataFrame:
    """The six product columns the reports read."""
    return products.select(*PRODUCT_REPORT_COLUMNS)


def customer_areas(customers: DataFrame, level: str) -> DataFrame:
    """Each customer row with its area at ``level`` (the GEOID truncated)."""
    level_length(level)
    return customers.select("customer_id", area("GEOID", level).alias("area"))


def check_state(state: str | int) -> str:
    """'All' or a two-digit state code."""
    return "All" if str(state) == "All" else normalize_state(state)
