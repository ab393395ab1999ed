"""Size-checked joins, shuffle sizing and the command line."""

import os

from pyspark.sql import functions as F

from areatiers.__main__ import main
from areatiers.operators.joins import join_small_side
from areatiers.session import input_bytes, size_shuffle_partitions

from tests.conftest import tables_dir


def test_small_side_join_same_either_way(spark):
    big = spark.range(1000).select((F.col("id") % 10).cast("string").alias("k"), "id")
    keys = spark.createDataFrame([("1",), ("3",)], "k string")
    broadcast = join_small_side(big, keys, ["k"], "left_semi")
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = join_small_side(big, keys, ["k"], "left_semi")
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    assert broadcast.count() == 200


def test_shuffle_partitions_sized_from_input(spark):
    d = tables_dir("sf0.01")
    size = input_bytes(spark, [f"{d}/products.parquet", f"{d}/customer_locations.parquet"])
    assert size == os.path.getsize(f"{d}/products.parquet") + os.path.getsize(f"{d}/customer_locations.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffle_partitions(spark, 1000 * 128 * 1024 * 1024) == 1000
        assert size_shuffle_partitions(spark, 10**14) == -(-10**14 // (128 * 1024 * 1024))
        assert size_shuffle_partitions(spark, size) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_command_line_writes_five_reports(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        main(["--tables", tables_dir("sf0.001"), "--out", f"{scratch}/out", "--state", "19",
              "--shuffle-partitions", "8"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    names = sorted(n for n in os.listdir(f"{scratch}/out") if n.endswith(".csv"))
    assert names == sorted(f"CustomerProduct{lvl}19.csv" for lvl in
                           ("Blocks", "Block Groups", "Tracts", "Counties", "States"))
