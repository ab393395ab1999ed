"""Loaders for the three report inputs, from landed tables or raw CSV files.

Each loader returns only what the reports read, optionally storing a typed copy on
the way so later runs skip raw parsing (``store_path``).  A stored copy is reused
only when it was completely written; a partial one raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.config import PRODUCT_REPORT_COLUMNS, level_length
from areatiers.functions.geography import area_order
from areatiers.operators.filters import (
    actual_customers, check_state, customer_cast, customers_in_state, products_in_state,
)
from areatiers.sources import csv as csv_source
from areatiers.sources.stored import DEFAULT_FORMAT, read_through


def load_customers(spark: SparkSession, raw: DataFrame, state: str | int = "All",
                   store_path: str | None = None, fmt: str = DEFAULT_FORMAT,
                   rebuild_partial: bool = False) -> DataFrame:
    """Actual customers (flag exactly 'True'), optionally one state: customer_id, GEOID.

    The stored copy holds every flagged row with typed coordinates and is national: it
    is taken before the state filter, so a later national run can reuse it.  Its files
    are sorted by GEOID, so a state filter on it skips the other states' row groups.
    """
    state = check_state(state)
    flagged = customer_cast(actual_customers(raw))
    if store_path is not None:
        flagged = read_through(spark, store_path, lambda: flagged, fmt, sort_within=[area_order("GEOID")],
                               rebuild_partial=rebuild_partial)
    return customers_in_state(flagged, state).select("customer_id", "GEOID")


def load_products(spark: SparkSession, raw: DataFrame, state: str | int = "All",
                  store_path: str | None = None, fmt: str = DEFAULT_FORMAT,
                  rebuild_partial: bool = False) -> DataFrame:
    """Product offers, optionally one state: the six columns the reports need.

    The stored copy is national and keeps every input column; its files are sorted by
    the recorded block, so a state filter on it skips the other states' row groups.
    """
    state = check_state(state)
    if store_path is not None:
        raw = read_through(spark, store_path, lambda: raw, fmt, sort_within=[area_order("block_geoid")],
                           rebuild_partial=rebuild_partial)
    return products_in_state(raw, state).select(*PRODUCT_REPORT_COLUMNS)


def load_baselines(spark: SparkSession, raw: DataFrame, level: str,
                   store_path: str | None = None, fmt: str = DEFAULT_FORMAT,
                   rebuild_partial: bool = False) -> DataFrame:
    """One level's base rows with every column as text, repeats kept."""
    level_length(level)
    rows = raw.where(F.col("level") == level).drop("level")
    if store_path is not None:
        rows = read_through(spark, store_path, lambda: rows, fmt, rebuild_partial=rebuild_partial)
    return rows


def read_customer_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """A raw customer file: every column as text, named by its header.

    Set ``line_breaks`` if addresses or other fields hold any; one task then reads the file.
    """
    return csv_source.scan_strings(spark, path, line_breaks)


def read_product_csv(spark: SparkSession, glob: str, line_breaks: bool = False) -> DataFrame:
    """All product files matching ``glob`` with declared types.

    Refuses a column outside the seven declared ones (naming it), files whose headers
    order the columns differently, and records that do not parse.
    """
    return csv_source.scan_products(spark, glob, line_breaks)


def read_base_csv(spark: SparkSession, path: str) -> DataFrame:
    """A base file of one level: every column as text."""
    return csv_source.scan_strings(spark, path)
