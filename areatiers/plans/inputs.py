"""The report inputs read from a folder of landed tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.config import LEVELS, PRODUCT_REPORT_COLUMNS
from areatiers.operators.filters import (
    actual_customers, check_state, customers_in_state, products_in_state,
)
from areatiers.functions.time import utc_instant
from areatiers.sources import inputs as loaders
from areatiers.sources import landed


@dataclass(frozen=True)
class ReportInputs:
    customers: DataFrame   # actual customers: customer_id, GEOID
    products: DataFrame    # the six product columns the reports read
    baselines: DataFrame   # area_baselines, every level, with ``level``


def report_inputs(spark: SparkSession, tables_dir: str, state: str | int = "All",
                  received_by=None) -> ReportInputs:
    """Customers, products and base rows for a national or single-state run.

    ``received_by`` keeps only product rows received at or before that time, for
    reports as they stood at a cutoff.  Both filters are pushed into the Parquet scans.
    """
    state = check_state(state)
    customers = customers_in_state(
        actual_customers(landed.customer_locations(spark, tables_dir)), state
    ).select("customer_id", "GEOID")
    products = landed.products(spark, tables_dir)
    if received_by is not None:
        products = products.where(F.col("received_at") <= utc_instant(received_by))
    products = products_in_state(products, state).select(*PRODUCT_REPORT_COLUMNS)
    return ReportInputs(customers, products, landed.area_baselines(spark, tables_dir))


def base_csv_path(base_dir: str, level: str) -> str:
    """A level's base file: ``{base_dir}/{level}BaseData.csv`` (the level name verbatim)."""
    return f"{base_dir.rstrip('/')}/{level}BaseData.csv"


def csv_report_inputs(spark: SparkSession, customers_csv: str, products_glob: str, base_dir: str,
                      state: str | int = "All", store_dir: str | None = None,
                      rebuild_partial: bool = False, line_breaks: bool = False) -> ReportInputs:
    """Report inputs from raw CSV files, optionally through stored typed copies.

    ``line_breaks`` tells that fields of customer or product files hold some.

    With ``store_dir``, each input is read from its stored copy when one was completely
    written, and otherwise parsed from CSV and stored there for later runs.  A partial
    copy (left by a stopped run) raises, or is rebuilt with ``rebuild_partial``.
    """
    def stored(name):
        return None if store_dir is None else f"{store_dir.rstrip('/')}/{name}"

    def customers():
        return loaders.load_customers(spark, loaders.read_customer_csv(spark, customers_csv, line_breaks), state,
                                      stored("customers"), rebuild_partial=rebuild_partial)

    def products():
        return loaders.load_products(spark, loaders.read_product_csv(spark, products_glob, line_breaks), state,
                                     stored("products"), rebuild_partial=rebuild_partial)

    def base(level):
        raw = loaders.read_base_csv(spark, base_csv_path(base_dir, level)).withColumn("level", F.lit(level))
        rows = loaders.load_baselines(spark, raw, level, stored(f"Base/{level}BaseData"),
                                      rebuild_partial=rebuild_partial)
        return rows.withColumn("level", F.lit(level))

    # The inputs are independent, so one's tasks run while another's last ones end.
    with ThreadPoolExecutor(max_workers=3) as pool:
        loads = [pool.submit(products), pool.submit(customers)]
        levels = list(pool.map(base, LEVELS))
        products, customers = [load.result() for load in loads]
    baselines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)
    return ReportInputs(customers, products, baselines)


def versioned_inputs(spark: SparkSession, paths, state: str | int = "All", store: bool = True) -> ReportInputs:
    """Report inputs of the data versions named in ``paths`` (a :class:`RunPaths`).

    With ``store``, each input is read from its stored table when completely written,
    and otherwise parsed from CSV and stored for later runs (national copies, so a
    single-state run can seed the store for a national one).
    """
    fmt = paths.fmt
    customers = loaders.load_customers(spark, loaders.read_customer_csv(spark, paths.customers_csv()), state,
                                       paths.stored_customers() if store else None, fmt)
    products = loaders.load_products(spark, loaders.read_product_csv(spark, paths.products_glob()), state,
                                     paths.stored_products() if store else None, fmt)
    levels = []
    for level in LEVELS:
        raw = loaders.read_base_csv(spark, paths.base_csv(level)).withColumn("level", F.lit(level))
        rows = loaders.load_baselines(spark, raw, level, paths.stored_base(level) if store else None, fmt)
        levels.append(rows.withColumn("level", F.lit(level)))
    return ReportInputs(customers, products, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels))


def stored_report_inputs(spark: SparkSession, tables_dir: str, store_dir: str,
                         rebuild_partial: bool = True) -> ReportInputs:
    """National report inputs through stored typed copies of the landed tables.

    Each copy (customers, products, one per base level) is reused when completely
    written; a copy left partial by a stopped run is rebuilt (``rebuild_partial``) or
    refused.
    """
    def stored(name: str) -> str:
        return f"{store_dir.rstrip('/')}/{name}"

    customers = loaders.load_customers(spark, landed.customer_locations(spark, tables_dir), "All",
                                       stored("customers"), rebuild_partial=rebuild_partial)
    products = loaders.load_products(spark, landed.products(spark, tables_dir), "All",
                                     stored("products"), rebuild_partial=rebuild_partial)
    raw = landed.area_baselines(spark, tables_dir)
    levels = [loaders.load_baselines(spark, raw, level, stored(f"Base/{level}BaseData"),
                                     rebuild_partial=rebuild_partial).withColumn("level", F.lit(level))
              for level in LEVELS]
    return ReportInputs(customers, products, reduce(lambda a, b: a.unionByName(b), levels))
