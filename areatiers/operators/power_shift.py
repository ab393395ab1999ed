"""How much the powers in each product file differ from those its business sent before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatiers.sources.stored import fresh_dir, store

FILE = ["business_id", "source_file"]


def power_shift_of_files(products: DataFrame) -> DataFrame:
    """(business_id, source_file, landed_at, powers, earlier_powers, shift) per product file.

    ``shift`` is the greatest difference between the share of a file's powers up to some value
    and that share of all powers in the business's earlier files: 0 for equal distributions, 1
    if one lies wholly below the other, and null if either has no powers.  A file landed when
    its first row did, and files of the same time aren't earlier than each other.

    A business's landing times are counted in spans of 1, 2, 4 ... times, and all that came before
    a file is put together from a few of them.  So a business with many files needs no comparison of each
    file with each other, and no task holds more than the distinct powers of one span.
    """
    spark = products.sparkSession
    counts = products.groupBy(*FILE, "product_max_power").agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("landed_at"))
    counts = store(counts.withColumnRenamed("product_max_power", "power"), fresh_dir(spark, "power-counts"))
    files = counts.groupBy(*FILE).agg(F.min("landed_at").alias("landed_at"), F.sum(F.when(F.col("power").isNotNull(), F.col("n")).otherwise(0)).alias("powers"))
    turn = F.dense_rank().over(Window.partitionBy("business_id").orderBy("landed_at")).cast("long") - 1
    before = Window.partitionBy("business_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("turn", turn).withColumn("last", F.max("turn").over(Window.partitionBy("business_id"))).withColumn("earlier_powers", F.coalesce(F.sum("powers").over(before), F.lit(0)))
    files = store(files, fresh_dir(spark, "files"))

    up_to = F.sum("n").over(Window.partitionBy(*FILE).orderBy("power"))
    powers = counts.where(F.col("power").isNotNull()).drop("landed_at").withColumn("up_to", up_to).join(files.select(*FILE, "turn", "last"), FILE)
    powers = store(powers, fresh_dir(spark, "powers"))

    def spans(number: Callable[[Column], Column]) -> DataFrame:
        """Rows of ``powers`` with each ``span`` that ``number`` (of its size's exponent) gives."""
        sizes = F.sequence(F.lit(0), F.length(F.bin("last")) - 1)
        found = F.filter(F.transform(sizes, lambda e: F.struct(e.alias("size"), number(e).alias("place"))),
                         lambda s: (s["place"] >= 0) & (s["place"] % 2 == 0))
        return powers.withColumn("span", F.explode(found))

    def shifted(e: Column) -> Column:
        return F.call_function("shiftright", F.col("turn"), e)

    # Times before the n-th are the spans just below n, one for each binary digit 1 of n; the
    # places of such spans are even.
    held = spans(shifted).groupBy("business_id", "span", "power").agg(F.sum("n").alias("n"))
    asked = spans(lambda e: shifted(e) - 1)
    grid = held.unionByName(asked.select("business_id", "span", "power", F.lit(0).cast("long").alias("n")))
    grid = grid.groupBy("business_id", "span", "power").agg(F.sum("n").alias("at"))
    grid = grid.withColumn("to", F.sum("at").over(Window.partitionBy("business_id", "span").orderBy("power")))
    earlier = (asked.join(grid, ["business_id", "span", "power"]).groupBy(*FILE, "power", "n", "up_to")
               .agg(F.sum("to").alias("to"), F.sum(F.col("to") - F.col("at")).alias("below")))
    own, old = F.col("powers"), F.col("earlier_powers")
    gap = F.greatest(F.abs(F.col("up_to") / own - F.col("to") / old), F.abs((F.col("up_to") - F.col("n")) / own - F.col("below") / old))
    shift = earlier.join(files.where("powers > 0 and earlier_powers > 0"), FILE).groupBy(*FILE).agg(F.max(gap).alias("shift"))
    return files.join(shift, FILE, "left").select(*FILE, "landed_at", "powers", "earlier_powers", "shift")
