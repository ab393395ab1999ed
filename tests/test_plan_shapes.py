"""Physical plans of the main jobs: pushdown, joins, and no Python in the hot path."""

import re

import pytest

from areatiers.operators.counts import geoid_counts
from areatiers.plans import analytics, audits, reports, tiers
from areatiers.plans.inputs import report_inputs

from tests.conftest import tables_dir


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain('formatted')`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_one_product_scan_with_thresholds_pushed(spark):
    i = report_inputs(spark, tables_dir("sf0.01"))
    text = plan_text(geoid_counts(i.customers, i.products))
    scans = re.findall(r"Scan parquet[^\n]*\n(?:[^\n]+\n)*?Location: [^\n]*products\.parquet[^\n]*\n"
                       r"(?:[^\n]+\n)*?ReadSchema: [^\n]*", text)
    assert len(scans) == 1
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", scans[0]).group(1)
    for f in ("EqualTo(product_tier,1)", "GreaterThanOrEqual(product_max_power,100)",
              "GreaterThanOrEqual(product_min_power,50)", "IsNotNull(customer_id)"):
        assert f in pushed
    assert "ReadSchema: struct<customer_id:string,product_model:int,product_max_power:int," in scans[0]
    assert "business_id" not in scans[0] and "source_file" not in scans[0]


def test_one_join_for_the_classification(spark):
    i = report_inputs(spark, tables_dir("sf0.01"))
    text = plan_text(geoid_counts(i.customers, i.products))
    assert len(re.findall(r"^\(\d+\) (SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", text, re.M)) == 1
    # Products are partially aggregated before their shuffle.
    assert re.search(r"Keys \[1\]: \[customer_id#\d+\]\nFunctions \[4\]: \[partial_max", text)


def test_state_prefix_reaches_both_scans(spark):
    i = report_inputs(spark, tables_dir("sf0.01"), state="19")
    text = plan_text(geoid_counts(i.customers, i.products))
    assert "StringStartsWith(GEOID,19)" in text
    assert "StringStartsWith(block_geoid,19)" in text


@pytest.mark.parametrize("job", [
    reports.report_blocks, reports.tier_reports_as_of, reports.tier_change_between_cutoffs,
    tiers.model_tier_matrix, tiers.geo_rollup, tiers.customer_cast, audits.customer_moves,
    audits.product_block_mismatch, audits.hierarchy_consistency, audits.baseline_quarantine,
    analytics.best_product_per_customer, analytics.business_reach, analytics.county_competition,
    analytics.pivotal_businesses, analytics.state_run_differences,
])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_single_partition_only_for_the_one_file_write(spark):
    i = report_inputs(spark, tables_dir("sf0.01"))
    text = plan_text(reports.level_report(i, "Blocks"))
    assert "SinglePartition" not in text and "RoundRobinPartitioning(1)" not in text
