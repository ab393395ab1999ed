"""Versioned paths, SQL over views, the join form of tiers and per-scope serving counts.

All rows here are made up for the tests.
"""

import os



from areatiers.config import TIERS
from areatiers.operators.counts import model_serving, model_tier_matrix
from areatiers.operators.sql import sql_over_views
from areatiers.operators.tiers import customers_of_tier, quality_slice
from areatiers.plans.inputs import report_inputs

from tests.conftest import tables_dir

HEADER = "business_id,customer_id,block_geoid,product_model,product_max_power,product_min_power,product_tier"


QUALITY_SLICE_SQL = """
SELECT * FROM products
WHERE product_tier = 1
  AND product_max_power >= :max_power
  AND product_min_power >= :min_power
  AND (:code IS NULL OR product_model = :code)
"""


def customers_of_tier_by_joins(customers, products, tier, scope):
    """The definition of a tier, as semi and anti joins with the two quality slices."""
    rows = customers.select("customer_id", "GEOID")
    lower, upper = (quality_slice(products, name, scope).select("customer_id") for name in ("Lower", "Upper"))
    if tier == "Bronze":
        return rows.join(lower, "customer_id", "left_anti")
    if tier == "Silver":
        return rows.join(lower, "customer_id", "left_semi").join(upper, "customer_id", "left_anti")
    return rows.join(upper, "customer_id", "left_semi")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_join_form_equals_rank_plan(spark):
    i = report_inputs(spark, tables_dir("sf0.001"))
    for scope in ("All", "C", "B", "A"):
        for tier in TIERS:
            a = customers_of_tier(i.customers, i.products, tier, scope)
            b = customers_of_tier_by_joins(i.customers, i.products, tier, scope)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_model_serving_matches_matrix(spark):
    i = report_inputs(spark, tables_dir("sf0.001"))
    wide = model_tier_matrix(i.customers, i.products, "Tracts")
    for scope, suffix in (("All", ""), ("B", "B")):
        narrow = model_serving(i.customers, i.products, "Tracts", scope)
        cols = [f"{t}Customers{suffix}" for t in TIERS]
        assert sorted(narrow.collect(), key=str) == sorted(wide.select("area", *cols).collect(), key=str)


def test_sql_over_views_binds_parameters(spark):
    products = spark.read.parquet(f"{tables_dir('sf0.001')}/products.parquet")
    by_sql = sql_over_views(spark, {"products": products}, QUALITY_SLICE_SQL,
                            {"max_power": 1000, "min_power": 200, "code": 2})
    assert by_sql.exceptAll(quality_slice(products, "Upper", "B")).count() == 0
    assert by_sql.count() == quality_slice(products, "Upper", "B").count()
