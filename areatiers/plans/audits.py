"""Jobs that audit the inputs and the reports' coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatiers.operators import audits, history, quarantine
from areatiers.operators.filters import actual_customers
from areatiers.operators.linkage import linked_ids, registrations
from areatiers.operators.nearest import locate_by_neighbour
from areatiers.operators.power_shift import power_shift_of_files
from areatiers.sources import landed
from areatiers.sources.stored import fresh_dir
from areatiers.sources.versioned import upsert_latest


def _actual(spark, tables_dir):
    return actual_customers(landed.customer_locations(spark, tables_dir))


def customers_outside_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual customer rows that a level's report silently drops."""
    return audits.customers_outside_base(_actual(spark, tables_dir), landed.area_baselines(spark, tables_dir))


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows whose customer id matches no actual customer."""
    return audits.orphan_products(landed.products(spark, tables_dir), _actual(spark, tables_dir))


def product_block_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows recorded in a block other than their customer's."""
    return audits.product_block_mismatch(landed.products(spark, tables_dir), _actual(spark, tables_dir))


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual customer ids on more than one row."""
    return audits.duplicate_customer_ids(_actual(spark, tables_dir))


def duplicate_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows repeated exactly, with their number of copies."""
    return audits.duplicate_rows(landed.products(spark, tables_dir), "copies")


def resubmitted_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product lines sent again in a later file."""
    return audits.resubmitted_product_rows(landed.products(spark, tables_dir))


def file_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against landed rows per product file."""
    return audits.file_row_reconciliation(landed.product_files(spark, tables_dir), landed.products(spark, tables_dir))


def product_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed product file's header against the declared columns."""
    return audits.product_header_check(landed.product_files(spark, tables_dir))


def late_product_rows(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Rows received more than ``days`` after the time they report on, per business and month."""
    return audits.late_product_rows(landed.products(spark, tables_dir), days)


def _split(tagged: DataFrame, out_dir: str) -> None:
    quarantine.clean_rows(tagged).write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantine.quarantined_rows(tagged).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def customer_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer rows tagged with the reasons they are unfit; writes clean and quarantine tables."""
    tagged = quarantine.customer_reasons(landed.customer_locations(spark, tables_dir))
    _split(tagged, out_dir or fresh_dir(spark, "customer-quarantine"))
    return tagged


def product_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product rows tagged with the reasons they are unfit; writes clean and quarantine tables."""
    tagged = quarantine.product_reasons(landed.products(spark, tables_dir))
    _split(tagged, out_dir or fresh_dir(spark, "product-quarantine"))
    return tagged


def baseline_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows tagged: level name, code shape, repeats and numeric population."""
    return quarantine.baseline_reasons(landed.area_baselines(spark, tables_dir))


def latest_customer_locations(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The current row per customer id, stored as the current customer table."""
    path = table_path or fresh_dir(spark, "current-customers")
    return upsert_latest(spark, landed.customer_locations(spark, tables_dir), path)


def customer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids whose area code changed: first and latest location."""
    return history.customer_moves(landed.customer_locations(spark, tables_dir))


def hierarchy_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base area's population against the sum over its child-level areas."""
    return history.hierarchy_consistency(landed.area_baselines(spark, tables_dir))


def report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: actual customers, those the report can place, and the report's total."""
    return history.report_coverage(_actual(spark, tables_dir), landed.area_baselines(spark, tables_dir))


def locate_customers_without_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual customers without an area code, with the block of the nearest one who has one."""
    return locate_by_neighbour(_actual(spark, tables_dir))


def linked_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers registered under several ids, whom reports count more than once."""
    return linked_ids(registrations(landed.customer_locations(spark, tables_dir)))


def product_file_power_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each product file's powers lie from those its business sent before, to hold back
    files with wrong units or swapped columns."""
    return power_shift_of_files(landed.products(spark, tables_dir))
