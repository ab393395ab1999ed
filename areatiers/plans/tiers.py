"""Jobs for the building blocks of the reports: input selection, tiers and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatiers.config import DEFAULT_RULES
from areatiers.operators import counts, filters, tiers
from areatiers.plans.inputs import report_inputs
from areatiers.sources import inputs as loaders
from areatiers.sources import landed


def _actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.actual_customers(landed.customer_locations(spark, tables_dir))


def customer_flag_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows flagged exactly 'True', all columns."""
    return _actual(spark, tables_dir)


def customer_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row typed: text ids and codes, 32-bit float coordinates."""
    return filters.customer_cast(landed.customer_locations(spark, tables_dir))


def customer_state_filter(spark: SparkSession, tables_dir: str, state: str | int = "19") -> DataFrame:
    """Customer rows of one state (by GEOID prefix), whatever their flag."""
    return filters.customers_in_state(landed.customer_locations(spark, tables_dir), filters.check_state(state))


def product_state_filter(spark: SparkSession, tables_dir: str, state: str | int = "19") -> DataFrame:
    """Product rows recorded in one state (by block prefix)."""
    return filters.products_in_state(landed.products(spark, tables_dir), filters.check_state(state))


def geo_prefix(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """Each actual customer row with its area at ``level``."""
    return filters.customer_areas(_actual(spark, tables_dir), level)


def quality_slice(spark: SparkSession, tables_dir: str, threshold: str = "Upper", scope: str = "All") -> DataFrame:
    """Product rows passing ``threshold`` within ``scope``."""
    return tiers.quality_slice(landed.products(spark, tables_dir), threshold, scope)


def customer_tier_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct actual customer id, its tier rank in each scope."""
    i = report_inputs(spark, tables_dir)
    return tiers.customer_tier_ranks(i.customers, i.products)


def customers_of_tier(spark: SparkSession, tables_dir: str, tier: str, scope: str = "All") -> DataFrame:
    """Actual customer rows whose tier within ``scope`` is ``tier``."""
    i = report_inputs(spark, tables_dir)
    return tiers.customers_of_tier(i.customers, i.products, tier, scope)


def bronze_customers(spark: SparkSession, tables_dir: str, scope: str = "All") -> DataFrame:
    """Actual customer rows with no product passing the lower threshold in ``scope``."""
    return customers_of_tier(spark, tables_dir, "Bronze", scope)


def silver_customers(spark: SparkSession, tables_dir: str, scope: str = "All") -> DataFrame:
    """Actual customer rows passing the lower threshold but not the upper in ``scope``."""
    return customers_of_tier(spark, tables_dir, "Silver", scope)


def gold_customers(spark: SparkSession, tables_dir: str, scope: str = "All") -> DataFrame:
    """Actual customer rows with a product passing the upper threshold in ``scope``."""
    return customers_of_tier(spark, tables_dir, "Gold", scope)


def total_customers(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """Actual customers per area at ``level``."""
    return counts.total_customers(_actual(spark, tables_dir), level)


def distinct_geographies(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """Areas at ``level`` holding an actual customer row."""
    return counts.distinct_geographies(_actual(spark, tables_dir), level)


def tier_counts(spark: SparkSession, tables_dir: str, level: str = "Counties", scope: str = "All",
                tier: str = "Gold") -> DataFrame:
    """Customers of one tier in one scope per area at ``level``."""
    i = report_inputs(spark, tables_dir)
    return counts.tier_counts(i.customers, i.products, level, scope, tier)


def model_tier_matrix(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """Per area at ``level``: the total and twelve scope-by-tier counts."""
    i = report_inputs(spark, tables_dir)
    return counts.model_tier_matrix(i.customers, i.products, level)


def geo_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide counts at all five levels, stacked, without base tables."""
    i = report_inputs(spark, tables_dir)
    return counts.geo_rollup(counts.geoid_counts(i.customers, i.products, DEFAULT_RULES))


def load_customers(spark: SparkSession, tables_dir: str, state: str | int = "All",
                   store_path: str | None = None) -> DataFrame:
    """Actual customers, optionally one state: customer_id and GEOID."""
    return loaders.load_customers(spark, landed.customer_locations(spark, tables_dir), state, store_path)


def load_products(spark: SparkSession, tables_dir: str, state: str | int = "All",
                  store_path: str | None = None) -> DataFrame:
    """Product offers, optionally one state: the six report columns."""
    return loaders.load_products(spark, landed.products(spark, tables_dir), state, store_path)


def load_baselines(spark: SparkSession, tables_dir: str, level: str = "Counties",
                   store_path: str | None = None) -> DataFrame:
    """One level's base rows, every column as text."""
    return loaders.load_baselines(spark, landed.area_baselines(spark, tables_dir), level, store_path)


def model_serving(spark: SparkSession, tables_dir: str, level: str = "Counties", scope: str = "All") -> DataFrame:
    """Per area at ``level``, the Bronze, Silver and Gold customers of one model scope."""
    i = report_inputs(spark, tables_dir)
    return counts.model_serving(i.customers, i.products, level, scope)
