"""Approximate answers against exact ones, and properties of the model-based estimates."""

import math

import pytest
from pyspark.sql import functions as F
from areatiers.plans import analytics, reports

from tests.conftest import duck, tables_dir


@pytest.fixture(scope="module")
def d():
    return tables_dir("sf0.01")


def test_distinct_customers_per_county_within_error(spark, d):
    got = {r["county"]: r["customers_est"] for r in analytics.approx_customers_per_county(spark, d).collect()}
    exact = dict(duck(d).execute(
        "SELECT substr(GEOID, 1, 5), count(DISTINCT customer_id) FROM customer_locations "
        "WHERE customer_flag = 'True' AND GEOID IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for county, n in exact.items():
        assert abs(got[county] - n) <= (2 if n < 40 else 0.05 * n), county


def test_power_quantiles_within_rank_error(spark, d):
    con = duck(d)
    for r in analytics.approx_power_quantiles(spark, d).collect():
        values = sorted(v for (v,) in con.execute(
            "SELECT product_max_power FROM products WHERE product_model = ? AND product_max_power IS NOT NULL",
            [r["product_model"]]).fetchall())
        assert r["values"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = q * len(values)
            lo = values.index(got)
            hi = len(values) - 1 - values[::-1].index(got)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_top_businesses_share(spark, d):
    got = {r["business_id"]: r for r in analytics.approx_top_businesses(spark, d).collect()}
    con = duck(d)
    total = con.execute("SELECT count(*) FROM products").fetchone()[0]
    for b, n in con.execute("SELECT business_id, count(*) FROM products GROUP BY 1").fetchall():
        if n >= 0.01 * total:
            assert b in got and abs(got[b]["rows_est"] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert b not in got


def test_raking_weights_reproduce_population(spark, d):
    rows = analytics.tier_raking_to_population(spark, d).collect()
    bands, counties = {}, {}
    for r in rows:
        if r["weight"] is not None:
            counties.setdefault(r["GEOID"], [r["population"], 0.0])[1] += r["weight"] * r["customers"]
            bands[r["income_band"]] = bands.get(r["income_band"], 0.0) + r["weight"] * r["customers"]
            assert math.isclose(r["est_bronze"] + r["est_silver"] + r["est_gold"], r["weight"] * r["customers"])
    assert counties and all(math.isclose(p, got, rel_tol=1e-9) for p, got in counties.values())
    con = duck(d)
    assert {r["GEOID"] for r in rows} == {g for (g,) in con.execute(
        "SELECT DISTINCT GEOID FROM area_baselines WHERE level = 'Counties'").fetchall()}
    residents = dict(con.execute("""
        SELECT CASE WHEN income >= 125000 THEN '125000 and over' WHEN income >= 75000 THEN '75000-124999'
                    WHEN income >= 40000 THEN '40000-74999' WHEN income >= 0 THEN 'under 40000' ELSE 'unknown' END, sum(people)
        FROM (SELECT max(CASE WHEN regexp_full_match(MedianIncome, '[0-9]+') THEN MedianIncome::DOUBLE END) AS income,
                     max(CASE WHEN regexp_full_match(Population, '[0-9]+') THEN Population::DOUBLE END) AS people
              FROM area_baselines WHERE level = 'Blocks' GROUP BY GEOID) GROUP BY 1""").fetchall())
    for band, total in bands.items():
        share = residents[band] / sum(residents[b] for b in bands)
        assert abs(total / sum(bands.values()) - share) < 0.01, band


def test_smoothed_shares_lie_between_raw_and_tract(spark, d):
    rows = {r["GEOID"]: r for r in analytics.small_area_gold_share_smoothing(spark, d).collect()}
    blocks = {g for (g,) in duck(d).execute("SELECT DISTINCT substr(GEOID, 1, 15) FROM area_baselines "
                                            "WHERE level = 'Blocks' AND GEOID IS NOT NULL").fetchall()}
    assert blocks <= set(rows)
    by_tract = {}
    for r in rows.values():
        by_tract.setdefault(r["GEOID"][:11], []).append(r)
    for own in by_tract.values():
        # Each block shows its tract's share: smoothed = (gold + 20 * tract) / (customers + 20).
        tract = [(r["smoothed_gold_share"] * (r["customers"] + 20) - r["gold"]) / 20 for r in own
                 if r["smoothed_gold_share"] is not None]
        assert not tract or max(tract) - min(tract) < 1e-9
        for r, prior in zip(own, tract):
            if r["customers"]:
                low, high = sorted((r["raw_gold_share"], prior))
                assert low - 1e-9 <= r["smoothed_gold_share"] <= high + 1e-9


def test_clusters_cover_counties_with_customers(spark, d):
    df = analytics.area_tier_profile_clusters(spark, d, k=4)
    assert df.select("cluster").distinct().count() <= 4
    counties = reports.report_counties(spark, d).where(F.col("TotalCustomers") > 0).select("GEOID").distinct()
    assert df.count() == counties.count()


def test_imputed_probabilities_sum_to_one(spark, d):
    for r in analytics.impute_tiers_without_products(spark, d).collect():
        if r["neighbours"]:
            assert math.isclose(r["p_bronze"] + r["p_silver"] + r["p_gold"], 1.0)
            assert r["predicted_tier"] in ("Bronze", "Silver", "Gold")
        else:
            assert r["predicted_tier"] is None


def test_sampled_report_is_close_to_full(spark, d):
    full = reports.report_states(spark, d).agg(F.sum("TotalCustomers")).first()[0]
    sampled = analytics.sampled_state_report(spark, d, fraction=0.5, seed=3).agg(F.sum("TotalCustomers")).first()[0]
    assert abs(sampled - full) < 0.1 * full
