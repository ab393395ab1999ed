"""Tier and report rules on a small hand-made fixture with odd rows.

Each triple below is Bronze/Silver/Gold; scopes are All, C, B, A.  Every row is made
up for the test.
"""

import pytest
from pyspark.sql import functions as F

from areatiers.config import COUNT_COLUMNS, LEVELS
from areatiers.operators.counts import geo_rollup, geoid_counts, model_tier_matrix
from areatiers.operators.filters import actual_customers, customers_in_state, products_in_state
from areatiers.operators.tiers import classify, customers_of_tier, quality_slice
from areatiers.plans.inputs import ReportInputs
from areatiers.plans.reports import level_report

CUSTOMERS = [
    ("c01", "010010201001000", "True"),   # exactly on the upper threshold
    ("c02", "010010201001000", "True"),   # exactly on the lower threshold
    ("c03", "010010201001001", "True"),   # one short on each power, in two rows
    ("c04", "010010201002000", "True"),   # Gold only if two rows were mixed
    ("c05", "010010202001000", "True"),   # strong product, no warranty
    ("c06", "010030101001000", "True"),   # no product
    ("c07", "110010001001000", "True"),   # unknown model code
    ("c08", "110010001001000", "True"),   # two models, duplicate product row
    ("c09", "110010001001000", "true"),   # wrong case: excluded
    ("c10", "110010001001000", "False"),  # excluded
    ("c11", "110010001001001", "True"),   # null power
    ("c11", "110010001001001", "True"),   # repeated customer row: counts twice
    (None, "110010001001001", "True"),    # null id: never counted
    ("c12", "720010001001000", "True"),   # area not in the base table
    ("c13", None, "True"),                # null area
    ("c14", "510130001001000", " True"),  # leading space: excluded
]

PRODUCTS = [
    ("c01", "010010201001000", 1, 1000, 200, 1),
    ("c02", "010010201001000", 2, 100, 50, 1),
    ("c03", "010010201001001", 4, 99, 50, 1),
    ("c03", "010010201001001", 4, 100, 49, 1),
    ("c04", "010010201002000", 1, 1000, 199, 1),
    ("c04", "010010201002000", 1, 999, 200, 1),
    ("c05", "010010202001000", 1, 5000, 5000, 0),
    ("c07", "110010001001000", 8, 2000, 500, 1),
    ("c08", "110010001001000", 2, 1500, 300, 1),
    ("c08", "110010001001000", 2, 1500, 300, 1),
    ("c08", "510130001001000", 4, 200, 60, 1),   # recorded in another state
    ("c09", "110010001001000", 1, 1000, 200, 1),
    ("c11", "110010001001001", 1, None, 500, 1),
    ("c12", "720010001001000", 1, 1000, 200, 1),
    ("c99", "510130001001000", 1, 1000, 200, 1),  # unknown customer
    (None, "110010001001001", 1, 1000, 200, 1),   # null id matches nobody
    ("c06", "010030101001000", None, 5000, 5000, None),  # null model and null warranty
    ("c06 ", "010030101001000", 1, 5000, 5000, 1),  # padded id matches nobody
]

BLOCKS = [
    ("010010201001000", "Alabama", "10"), ("010010201001001", "Alabama", "20"),
    ("010010201002000", "Alabama", "30"), ("010010202001000", "Alabama", "40"),
    ("010030101001000", "Alabama", "50"), ("110010001001000", "District of Columbia", "60"),
    ("110010001001001", "District of Columbia", "70"), ("510130001001000", "Virginia", "80"),
]

# (level, GEOID) -> total, then Bronze/Silver/Gold per scope All, C, B, A
EXPECTED = {
    ("Blocks", "010010201001000"): (2, "0/1/1", "2/0/0", "1/1/0", "1/0/1"),
    ("Blocks", "010010201001001"): (1, "1/0/0", "1/0/0", "1/0/0", "1/0/0"),
    ("Blocks", "010010201002000"): (1, "0/1/0", "1/0/0", "1/0/0", "0/1/0"),
    ("Blocks", "010010202001000"): (1, "1/0/0", "1/0/0", "1/0/0", "1/0/0"),
    ("Blocks", "010030101001000"): (1, "1/0/0", "1/0/0", "1/0/0", "1/0/0"),
    ("Blocks", "110010001001000"): (2, "0/0/2", "1/1/0", "1/0/1", "2/0/0"),
    ("Blocks", "110010001001001"): (2, "2/0/0", "2/0/0", "2/0/0", "2/0/0"),
    ("Blocks", "510130001001000"): (0, "0/0/0", "0/0/0", "0/0/0", "0/0/0"),
    ("Counties", "01001"): (5, "2/2/1", "5/0/0", "4/1/0", "3/1/1"),
    ("Counties", "01003"): (1, "1/0/0", "1/0/0", "1/0/0", "1/0/0"),
    ("Counties", "11001"): (4, "2/0/2", "3/1/0", "3/0/1", "4/0/0"),
    ("Counties", "51013"): (0, "0/0/0", "0/0/0", "0/0/0", "0/0/0"),
    ("States", "01"): (6, "3/2/1", "6/0/0", "5/1/0", "4/1/1"),
    ("States", "11"): (4, "2/0/2", "3/1/0", "3/0/1", "4/0/0"),
    ("States", "51"): (0, "0/0/0", "0/0/0", "0/0/0", "0/0/0"),
}


def _flat(expected):
    total, *triples = expected
    return (total, *[int(x) for t in triples for x in t.split("/")])


@pytest.fixture(scope="module")
def fixture(spark):
    raw = spark.createDataFrame(CUSTOMERS, "customer_id string, GEOID string, customer_flag string")
    products = spark.createDataFrame(
        PRODUCTS, "customer_id string, block_geoid string, product_model int, product_max_power int, "
                  "product_min_power int, product_tier int")
    blocks = spark.createDataFrame(BLOCKS, "GEOID string, StateName string, Population string")
    rows = []
    for level, n in LEVELS.items():
        rows.append(blocks.groupBy(F.substring("GEOID", 1, n).alias("GEOID"))
                    .agg(F.min("StateName").alias("StateName"), F.sum("Population").cast("string").alias("Population"))
                    .withColumn("level", F.lit(level)))
    baselines = rows[0]
    for r in rows[1:]:
        baselines = baselines.unionByName(r)
    customers = actual_customers(raw).select("customer_id", "GEOID")
    return ReportInputs(customers, products, baselines)


@pytest.mark.parametrize("level", ["Blocks", "Counties", "States"])
def test_golden_reports(fixture, level):
    got = {r["GEOID"]: tuple(r[c] for c in COUNT_COLUMNS) for r in level_report(fixture, level).collect()}
    want = {g: _flat(v) for (lvl, g), v in EXPECTED.items() if lvl == level}
    assert got == want


def test_single_state_run_drops_products_recorded_elsewhere(fixture):
    state = ReportInputs(customers_in_state(fixture.customers, 11),
                         products_in_state(fixture.products, "11"), fixture.baselines)
    rows = {r["GEOID"]: tuple(r[c] for c in COUNT_COLUMNS) for r in level_report(state, "States").collect()}
    assert rows["11"] == _flat((4, "2/0/2", "4/0/0", "3/0/1", "4/0/0"))
    assert rows["01"] == _flat((0, "0/0/0", "0/0/0", "0/0/0", "0/0/0"))
    assert set(rows) == {"01", "11", "51"}


def test_state_code_one_digit_equals_two(fixture):
    a = customers_in_state(fixture.customers, 1).collect()
    b = customers_in_state(fixture.customers, "01").collect()
    assert sorted(a, key=str) == sorted(b, key=str) and len(a) == 6


def test_tiers_partition_customer_rows(fixture):
    for scope in ("All", "C", "B", "A"):
        parts = [customers_of_tier(fixture.customers, fixture.products, t, scope).count()
                 for t in ("Bronze", "Silver", "Gold")]
        assert sum(parts) == fixture.customers.count()


def test_null_id_is_bronze_and_never_counted(fixture):
    bronze = customers_of_tier(fixture.customers, fixture.products, "Bronze", "All")
    assert bronze.where(F.col("customer_id").isNull()).count() == 1
    matrix = model_tier_matrix(fixture.customers, fixture.products, "Blocks")
    row = matrix.where(F.col("area") == "110010001001001").first()
    assert row["TotalCustomers"] == 2


def test_null_area_kept_in_matrix(fixture):
    matrix = model_tier_matrix(fixture.customers, fixture.products, "Counties")
    assert matrix.where(F.col("area").isNull()).first()["TotalCustomers"] == 1


def test_silver_is_not_a_threshold(fixture):
    with pytest.raises(ValueError):
        quality_slice(fixture.products, "Silver")


def test_upper_slice_inside_lower(fixture):
    upper = quality_slice(fixture.products, "Upper", "All")
    lower = quality_slice(fixture.products, "Lower", "All")
    assert upper.subtract(lower).count() == 0


def test_repeated_base_row_repeats_counts(spark, fixture):
    base = fixture.baselines.unionByName(fixture.baselines.where(F.col("GEOID") == "11"))
    report = level_report(ReportInputs(fixture.customers, fixture.products, base), "States")
    rows = report.where(F.col("GEOID") == "11").collect()
    assert len(rows) == 2 and all(r["TotalCustomers"] == 4 for r in rows)


def test_block_missing_from_block_base_counts_in_county(spark, fixture):
    base = fixture.baselines.where(~((F.col("level") == "Blocks") & (F.col("GEOID") == "010010201001000")))
    inputs = ReportInputs(fixture.customers, fixture.products, base)
    blocks = level_report(inputs, "Blocks")
    counties = level_report(inputs, "Counties")
    assert blocks.agg(F.sum("TotalCustomers")).first()[0] == 8
    assert counties.where(F.col("GEOID") == "01001").first()["TotalCustomers"] == 5


def test_classify_keeps_every_row(fixture):
    ranked = classify(fixture.customers, fixture.products)
    assert ranked.count() == fixture.customers.count()
