"""Jobs that compare the previous and the current data version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatiers.operators import versions
from areatiers.operators.filters import actual_customers
from areatiers.sources import landed


def _customers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Actual customers of the previous and the current version."""
    return (actual_customers(landed.read_table(spark, tables_dir, landed.CUSTOMER_LOCATIONS_PREVIOUS)),
            actual_customers(landed.customer_locations(spark, tables_dir)))


def _products(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return landed.read_table(spark, tables_dir, landed.PRODUCTS_PREVIOUS), landed.products(spark, tables_dir)


def customer_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers added, dropped or moved since the previous version."""
    return versions.customer_version_diff(*_customers(spark, tables_dir))


def tier_flows_between_versions(spark: SparkSession, tables_dir: str, level: str = "Counties") -> DataFrame:
    """Per area of ``level``: how many customers went from each tier to each other."""
    return versions.tier_flows(*_customers(spark, tables_dir), *_products(spark, tables_dir), level)


def business_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: the customers that its offers gained and lost since the previous version."""
    return versions.business_version_diff(_customers(spark, tables_dir)[1], *_products(spark, tables_dir))
