"""The reports over repaired inputs, on rows made for the test."""

from datetime import datetime

from areatiers.operators.repair import current_customers, unusable_rows, with_repaired_keys
from areatiers.plans import reports

from tests.conftest import tables_dir

BLOCK, OTHER = "010010201001000", "190010201001000"


def test_keys_are_repaired_and_only_the_latest_row_counts(spark):
    day = [datetime(2026, 1, d) for d in range(1, 6)]
    rows = [
        (" a ", BLOCK[1:], "True", day[0]), ("a", f" {OTHER} ", "True", day[1]),      # moved
        ("b", BLOCK, "True", day[0]), ("b ", BLOCK, "False", day[1]),                  # left
        ("c", BLOCK, "True", day[0]), ("c", OTHER, "True", day[0]), ("c", OTHER, None, day[0]),  # tie
        ("d", BLOCK, "True", day[0]), ("d", "1234", "True", day[3]),                   # the later row can't be used
        ("", BLOCK, "True", day[0]), (None, BLOCK, "True", day[0]), ("e", None, "True", day[0]), ("  ", "x", "no", day[0]),
    ]
    repaired = with_repaired_keys(spark.createDataFrame(rows, "customer_id string, GEOID string, customer_flag string, updated_at timestamp"))
    assert sorted(map(tuple, current_customers(repaired).collect())) == [("a", OTHER), ("c", OTHER), ("d", BLOCK)]
    bad = unusable_rows(repaired)
    assert bad.columns == ["customer_id", "GEOID", "customer_flag", "updated_at", "reasons"]
    assert sorted(((r["customer_id"], r["GEOID"], r["reasons"]) for r in bad.collect()), key=str) == sorted([
        ("d", "1234", ["GEOID"]), ("", BLOCK, ["customer_id"]), (None, BLOCK, ["customer_id"]), ("e", None, ["GEOID"]),
        ("  ", "x", ["customer_id", "GEOID"])], key=str)


def test_both_outputs_are_written(spark, scratch):
    d = tables_dir("sf0.001")
    result = reports.clean_tier_reports(spark, d, f"{scratch}/out")
    for level in ("Blocks", "States"):
        written = spark.read.option("header", True).csv(f"{scratch}/out/CustomerProduct{level}All.csv")
        assert written.columns == result.columns[1:]
        assert written.count() == result.where(result["level"] == level).count() > 0
    landed = spark.read.parquet(f"{d}/customer_locations.parquet")
    kept = spark.read.parquet(f"{scratch}/out/quarantine")
    assert kept.count() > 0 and kept.drop("reasons").exceptAll(landed).isEmpty()
