import os
from dataclasses import replace

import pytest

from areatiers.config import LEVELS, SCOPES, TIERS, count_columns
from areatiers.plans import reports
from areatiers.plans.inputs import report_inputs

from tests.conftest import  tables_dir


def test_tiers_partition_total(spark):
    df = reports.report_counties(spark, tables_dir("sf0.01"))
    for scope in SCOPES:
        suffix = "" if scope == "All" else scope
        bad = df.where(
            sum(df[f"{t}Customers{suffix}"] for t in TIERS) != df["TotalCustomers"]
        ).count()
        assert bad == 0


def test_rollup_levels_sum_to_same_totals(spark):
    from pyspark.sql import functions as F
    from areatiers.config import COUNT_COLUMNS
    from areatiers.plans import tiers
    df = tiers.geo_rollup(spark, tables_dir("sf0.01"))
    sums = df.groupBy("level").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]).collect()
    assert len(sums) == len(LEVELS)
    assert len({tuple(r[c] for c in COUNT_COLUMNS) for r in sums}) == 1


def test_all_models_scope_bounds_each_model(spark):
    df = reports.report_tracts(spark, tables_dir("sf0.01"))
    for scope in ("C", "B", "A"):
        assert df.where(df["GoldCustomers"] < df[f"GoldCustomers{scope}"]).count() == 0
        assert df.where(df["BronzeCustomers"] > df[f"BronzeCustomers{scope}"]).count() == 0


def test_versions_and_their_difference(spark, scratch):
    """Both versions' reports equal separate runs, and the products' difference equals theirs."""
    d = tables_dir("sf0.001")
    both = reports.versioned_tier_reports(spark, d, scratch)
    current = both.where("version = 'current'").drop("version")
    assert sorted(current.collect(), key=str) == sorted(reports.national_tier_reports(spark, d).collect(), key=str)
    assert both.groupBy("version").count().select("count").distinct().count() == 1
    name = "CustomerProductcurrentTractsAll"
    assert {f"{name}.csv", f"{name}.parquet", f"{name}_ByState.csv"} <= set(os.listdir(f"{scratch}/current"))
    i = report_inputs(spark, d)
    before = replace(i, products=spark.read.parquet(f"{d}/products_previous.parquet"))
    old, new = ({r["GEOID"]: r for r in reports.level_report(x, "Counties").collect()} for x in (before, i))
    for row in reports.report_version_diff(spark, d).collect():
        for column in count_columns():
            assert row[column] == new[row["GEOID"]][column] - old[row["GEOID"]][column]
