"""Reading raw CSV files, stored copies, report outputs and restarts, on files the tests write.

All rows here are made up for the tests.
"""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from areatiers.config import PRODUCT_FILE_COLUMNS
from areatiers.functions.geography import area_order
from areatiers.operators.filters import customer_cast
from areatiers.plans import reports
from areatiers.plans.inputs import csv_report_inputs
from areatiers.sinks import  write_table
from areatiers.sources.inputs import load_customers, load_products, read_customer_csv, read_product_csv
from areatiers.sources.stored import PartialTableError, read_stored, read_through, store, table_state

from tests.conftest import tables_dir

HEADER = ",".join(PRODUCT_FILE_COLUMNS)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_storing_twice_refused_and_partial_copy_raises(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    store(df, f"{scratch}/t")
    with pytest.raises(AnalysisException):
        store(df, f"{scratch}/t")
    os.makedirs(f"{scratch}/partial")
    _write(f"{scratch}/partial/part-0.parquet", "not parquet")
    assert table_state(spark, f"{scratch}/partial") == "partial"
    with pytest.raises(PartialTableError):
        read_stored(spark, f"{scratch}/partial")
    with pytest.raises(PartialTableError):
        read_through(spark, f"{scratch}/partial", lambda: df)


def test_stored_copy_is_returned_even_when_source_changed(spark, scratch):
    first = spark.createDataFrame([("c1", "1", "2", "010010201001000", "True")],
                                  "customer_id string, latitude string, longitude string, GEOID string, customer_flag string")
    load_customers(spark, first, "All", f"{scratch}/stored").collect()
    changed = first.withColumn("customer_id", F.lit("c2"))
    rows = load_customers(spark, changed, "All", f"{scratch}/stored").collect()
    assert [r["customer_id"] for r in rows] == ["c1"]


def test_state_load_then_national_load_from_cold_store(spark, scratch):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/customer_locations.parquet")
    one = load_customers(spark, raw, "19", f"{scratch}/cust").count()
    everyone = load_customers(spark, raw, "All", f"{scratch}/cust").count()
    assert 0 < one < everyone == raw.where(F.col("customer_flag") == "True").count()


def test_products_stored_copy_keeps_every_column(spark, scratch):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/products.parquet")
    load_products(spark, raw, "All", f"{scratch}/prod").count()
    assert read_stored(spark, f"{scratch}/prod").columns == raw.columns


def test_table_sink_overwrites(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, n bigint")
    write_table(df, f"{scratch}/tab")
    write_table(df, f"{scratch}/tab")
    assert read_stored(spark, f"{scratch}/tab").count() == 1


def test_runs_in_one_folder_use_their_own_inputs(spark, scratch):
    total = lambda df: df.where(F.col("level") == "States").agg(F.sum("TotalCustomers")).first()[0]
    small, large, one = tables_dir("sf0.001"), tables_dir("sf0.01"), f"{scratch}/one"
    for again in (reports.national_tier_reports, reports.rerun_reports_after_stop):
        for tables in (small, large):
            fresh = reports.national_tier_reports(spark, tables, f"{scratch}/{again.__name__}-{os.path.basename(tables)}")
            assert total(again(spark, tables, one)) == total(fresh)
    for state in ("19", "05"):
        fresh = reports.single_state_tier_reports(spark, large, state, f"{scratch}/{state}")
        assert total(reports.single_state_tier_reports(spark, large, state, one)) == total(fresh)


def _tasks(spark, group, work):
    """The number of tasks in each stage that ``work`` runs."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return [stage.numTasks for stage in stages if stage]


def test_csv_inputs_end_to_end(spark, scratch):
    base = f"{scratch}/raw"
    _write(f"{base}/c5.csv", "customer_id,latitude,longitude,GEOID,customer_flag\n"
           "c1,1,2,010010201001000,True\nc2,1,2,010010201001000,True\nc3,1,2,010010201001000,False\n")
    _write(f"{base}/vp3/product_1.csv", HEADER + "\nb,c1,010010201001000,1,1000,200,1\n")
    _write(f"{base}/vp3/product_2.csv", HEADER + "\nb,c2,010010201001000,2,100,50,1\n")
    for level, key in (("Blocks", "010010201001000"), ("Block Groups", "010010201001"),
                       ("Tracts", "01001020100"), ("Counties", "01001"), ("States", "01")):
        _write(f"{base}/base/{level}BaseData.csv", f"GEOID,StateName,Population\n{key},Alabama,010\n")
    inputs = csv_report_inputs(spark, f"{base}/c5.csv", f"{base}/vp3/product_*.csv", f"{base}/base",
                               store_dir=f"{scratch}/stored")
    out = reports.run_tier_reports(spark, inputs, f"{scratch}/reports")
    assert out.count() == 5
    for row in out.collect():
        assert row["Population"] == "010"
        assert (row["TotalCustomers"], row["SilverCustomers"], row["GoldCustomers"]) == (2, 1, 1)
    assert table_state(spark, f"{scratch}/stored/Base/Block GroupsBaseData") == "complete"


def test_partial_stored_input_rebuilt_only_when_resuming(spark, scratch):
    base = f"{scratch}/raw"
    _write(f"{base}/c.csv", "customer_id,latitude,longitude,GEOID,customer_flag\nc1,1,2,010010201001000,True\n")
    _write(f"{base}/p/product_1.csv", HEADER + "\nb,c1,010010201001000,1,1000,200,1\n")
    for level, key in (("Blocks", "010010201001000"), ("Block Groups", "010010201001"),
                       ("Tracts", "01001020100"), ("Counties", "01001"), ("States", "01")):
        _write(f"{base}/base/{level}BaseData.csv", f"GEOID,StateName,Population\n{key},Alabama,5\n")
    # A copy cut off mid-write: a data file but no completion marker.
    _write(f"{scratch}/stored/customers/part-00000.parquet", "cut off")
    with pytest.raises(PartialTableError):
        csv_report_inputs(spark, f"{base}/c.csv", f"{base}/p/product_*.csv", f"{base}/base",
                          store_dir=f"{scratch}/stored")
    inputs = csv_report_inputs(spark, f"{base}/c.csv", f"{base}/p/product_*.csv", f"{base}/base",
                               store_dir=f"{scratch}/stored", rebuild_partial=True)
    assert inputs.customers.count() == 1
    assert table_state(spark, f"{scratch}/stored/customers") == "complete"


def test_quarantine_split_tables(spark, scratch):
    from areatiers.plans import audits
    d = tables_dir("sf0.001")
    tagged = audits.customer_quarantine(spark, d, out_dir=f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/q/clean")
    held = spark.read.parquet(f"{scratch}/q/quarantine")
    assert "reasons" not in clean.columns and "reasons" in held.columns
    assert clean.count() + held.count() == tagged.count()
    assert held.where(F.size("reasons") == 0).count() == 0


def test_upsert_replaces_rows_by_key(spark, scratch):
    from areatiers.sources.versioned import read_current, upsert_latest
    import datetime as dt
    schema = "customer_id string, latitude string, longitude string, GEOID string, customer_flag string, " \
             "address string, updated_at timestamp"
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    first = spark.createDataFrame([("a", "1", "1", "010010201001000", "True", "x", t0),
                                   ("b", "1", "1", "010010201001001", "True", "y", t0)], schema)
    upsert_latest(spark, first, f"{scratch}/current")
    later = spark.createDataFrame([("a", "1", "1", "110010001001000", "True", "moved", t1),
                                   ("b", "1", "1", "999999999999999", "True", "stale", dt.datetime(2025, 1, 1))], schema)
    upsert_latest(spark, later, f"{scratch}/current")
    rows = {r["customer_id"]: r["GEOID"] for r in read_current(spark, f"{scratch}/current").collect()}
    assert rows == {"a": "110010001001000", "b": "010010201001001"}


def test_upserts_write_only_their_rows_until_merged(spark, scratch):
    from areatiers.sources.versioned import read_current, upsert_latest, versions
    path = f"{scratch}/current"
    rows = spark.range(1000).selectExpr(
        "cast(id as string) customer_id", "'1' latitude", "'1' longitude", "'old' GEOID", "'True' customer_flag",
        "'x' address", "timestamp'2026-01-01' updated_at")
    upsert_latest(spark, rows, path, merge_every=3)
    newer = rows.where("customer_id < 5").withColumn("GEOID", F.lit("new")).withColumn(
        "updated_at", F.lit("2026-02-01").cast("timestamp"))
    for _ in range(3):
        current = upsert_latest(spark, newer, path, merge_every=3)
    assert spark.read.parquet(f"{path}/v000000001").count() == 5
    assert versions(spark, f"{path}/merged") == [2]
    assert current.count() == 1000 and current.where("GEOID = 'new'").count() == 5
    empty = upsert_latest(spark, rows.limit(0), f"{scratch}/empty")
    assert empty.columns == rows.columns and empty.isEmpty()
    assert read_current(spark, f"{scratch}/absent") is None


def test_area_order_is_the_order_of_the_codes_text(spark):
    codes = ["19", "190010001001000", "190010001001001", "19002", "0100", "010010201001000", "72", "not a code", None]
    rows = spark.createDataFrame([(c,) for c in codes], "code string").coalesce(1)
    found = [r["code"] for r in rows.sortWithinPartitions(area_order("code")).collect()]
    assert set(found[:2]) == {"not a code", None}
    assert found[2:] == sorted(codes[:-2])
