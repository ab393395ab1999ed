"""Landed tables: one Parquet dataset per table in a folder of tables.

``customer_locations``, ``products``, ``product_files`` and ``area_baselines`` arrive
with ids and area codes as text.  Reads are plain scans: Catalyst prunes them to the
columns a job uses and pushes the job's filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_LOCATIONS = "customer_locations"
PRODUCTS = "products"
PRODUCT_FILES = "product_files"
AREA_BASELINES = "area_baselines"
# Whole snapshots of the data version before.
CUSTOMER_LOCATIONS_PREVIOUS = "customer_locations_previous"
PRODUCTS_PREVIOUS = "products_previous"


def table_path(tables_dir: str, name: str) -> str:
    """``{tables_dir}/{name}.parquet`` for a local folder or a file-system URI."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` from the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def customer_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMER_LOCATIONS)


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCTS)


def product_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_FILES)


def area_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AREA_BASELINES)
