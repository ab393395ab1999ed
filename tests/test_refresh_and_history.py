"""Refreshed reports, tier histories and stored offer profiles on rows made for the tests."""

import duckdb
from pyspark.sql import functions as F

from areatiers.config import COUNT_COLUMNS
from areatiers.operators.profiles import store_by_customer
from areatiers.operators.refresh import refresh_reports
from areatiers.operators.counts import geoid_counts
from areatiers.plans import reports

from tests.conftest import tables_dir

BLOCK = "010010201001000"
OFFER = "customer_id string, block_geoid string, product_model int, product_max_power int, product_min_power int, product_tier int, change int"


def test_tiers_fall_when_offers_are_withdrawn(spark, scratch):
    def step(version, customers, offers, since=None):
        customers = spark.createDataFrame([(i, BLOCK, n) for i, n in customers], "customer_id string, GEOID string, change int")
        offers = spark.createDataFrame([(i, BLOCK, 1, power, 200, 1, n) for i, power, n in offers], OFFER)
        report = refresh_reports(spark, f"{scratch}/state", version, customers, offers, base, since).where("level = 'States'").first()
        return [report[c] for c in ("TotalCustomers", "BronzeCustomers", "SilverCustomers", "GoldCustomers", "GoldCustomersA", "changed")]

    base = spark.createDataFrame([("States", "01", "x"), ("States", "02", "y")], "level string, GEOID string, StateName string").where("GEOID = '01'")
    assert step("v1", [("a", 1), ("b", 1), ("b", 1)], [("a", 1000, 1), ("a", 1000, 1), ("b", 100, 1)]) == [3, 0, 2, 1, 1, True]
    # One of two equal offers goes: nothing changes.
    assert step("v2", [], [("a", 1000, -1)], "v1") == [3, 0, 2, 1, 1, False]
    # The other one goes too, a customer leaves, and a new one comes.
    third = ([("b", -1), ("c", 1)], [("a", 1000, -1), ("c", 1000, 1), ("b", 100, -1), ("b", 100, 1)])
    assert step("v3", *third, "v2") == [3, 1, 1, 1, 1, True]
    assert step("v3", *third, "v2") == [3, 1, 1, 1, 1, True]
    assert step("v4", [("a", -1), ("b", -1), ("c", -1)], [], "v3") == [0, 0, 0, 0, 0, True]


def test_a_repeated_refresh_changes_nothing(spark, scratch):
    d = tables_dir("sf0.001")
    first = sorted(reports.refresh_tier_reports(spark, d, f"{scratch}/r").collect(), key=str)
    assert sorted(reports.refresh_tier_reports(spark, d, f"{scratch}/r").collect(), key=str) == first
    written = spark.read.option("header", True).csv(f"{scratch}/r/CustomerProductStatesAll.csv")
    assert written.columns[-13:] == COUNT_COLUMNS and written.count() > 0


def test_reports_of_any_time_from_the_history_alone(spark, scratch):
    d = tables_dir("sf0.01")
    history = reports.customer_tier_history(spark, d, f"{scratch}/history")
    for cutoff in ("2025-01-01 00:00:00", "2026-03-01 12:00:00", "2026-12-31 00:00:00"):
        got = reports.tier_report_from_history(spark, d, history, "Counties", cutoff).collect()
        assert sorted(got, key=str) == sorted(reports.tier_reports_as_of(spark, d, "Counties", cutoff).collect(), key=str)


def test_joins_leave_stored_customers_in_place(spark, scratch):
    ids = spark.range(1000).select(F.col("id").cast("string").alias("customer_id"), F.lit(1).alias("n"))
    stored = store_by_customer(ids, "customers_in_buckets", f"{scratch}/buckets", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.join(ids.withColumnRenamed("n", "new"), "customer_id")
        assert joined.count() == 1000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE customers_in_buckets")
