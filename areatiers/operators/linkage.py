"""Customers registered under several ids, found by nearly equal address and place.

Two addresses at most two edits apart share a third of the shorter one unchanged and nearly in
place, since two edits can touch only two of its three parts.  So registrations meet by the
parts of their addresses, within a coarse cell and for the same house number, and only those
that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.config import CUSTOMER_FLAG
from areatiers.operators.groups import connected_groups
from areatiers.sources.stored import fresh_dir, store

EDITS = 2
NEAR = "0.0005"             # degrees of latitude and of longitude
CELLS_PER_DEGREE = 200      # a cell is ten times as wide as NEAR, so few places touch two
DEGREES = "decimal(24,12)"
# How far an unchanged part can lie from its place in the shorter address, by the difference of
# lengths: characters added before it, and then after it, make up at most EDITS edits.
# Of two addresses of one length, either can be the one that is cut.  What lies further back in one
# lies further on in the other, so no shift is negative.
SHIFTS = {more: [s for s in range(EDITS + 1) if s + abs(more - s) <= EDITS] for more in range(EDITS + 1)}


def registrations(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, address, latitude, longitude) of actual customers with an id, an
    address and coordinates written as decimals with a dot."""
    decimal = r"^-?[0-9]+\.[0-9]+\z"
    fit = (F.col("customer_flag") == CUSTOMER_FLAG) & F.col("customer_id").isNotNull() & (F.col("address") != "")
    return (customers.where(fit & F.col("latitude").rlike(decimal) & F.col("longitude").rlike(decimal))
            .select("customer_id", "address", "latitude", "longitude").distinct())


def _cells(degrees: str, around: str = "0") -> Column:
    """The cells that a coordinate's surroundings touch."""
    low, high = (F.floor(F.expr(f"({degrees} {sign} {around}BD) * {CELLS_PER_DEGREE}")).cast("long") for sign in "-+")
    return F.sequence(low, high)


def _parts(shorter: Column, more: int, shift: int) -> Column:
    """The keys of an address's thirds, cut as in one of ``shorter`` length and shifted."""
    def part(i: int) -> Column:
        begin, end = (F.floor(shorter * k / (EDITS + 1)).cast("int") for k in (i, i + 1))
        return F.xxhash64(F.lit(i), shorter, F.substr("text", begin + shift + 1, end - begin))

    return F.when(shorter >= 0, F.array(*[part(i) for i in range(EDITS + 1)]))


def _keys(sites: DataFrame, around: str, parts: Column) -> DataFrame:
    """(key, site): one row for each part of a site's address in each cell."""
    cells = (sites.withColumn("part", F.explode(F.array_distinct(parts))).withColumn("row", F.explode(_cells("lat", around)))
             .withColumn("column", F.explode(_cells("lon", around))))
    return cells.select(F.xxhash64("part", "row", "column", "number").alias("key"), "site")


def matching_sites(sites: DataFrame) -> DataFrame:
    """(a, b): ``first_id`` of every two sites whose places and addresses nearly agree."""
    length = F.length("text")
    # The side with fewer parts is the one put into all cells around it.
    whole = _keys(sites, NEAR, _parts(length, 0, 0))
    shifted = F.flatten(F.array_compact(F.array(*[_parts(length - more, more, s) for more, shifts in SHIFTS.items() for s in shifts])))
    met = _keys(sites, "0", shifted).withColumnRenamed("site", "other").join(whole, "key").where("site <> other")
    met = met.select("site", "other").distinct()
    a, b = (sites.select(*[F.col(c).alias(f"{c}_{side}") for c in ("site", "first_id", "text", "number", "lat", "lon")]) for side in "ab")
    near = [F.abs(F.col(f"{c}_a") - F.col(f"{c}_b")) <= F.lit(NEAR).cast(DEGREES) for c in ("lat", "lon")]
    return (met.join(a, F.col("site") == F.col("site_a")).join(b, F.col("other") == F.col("site_b"))
            .where(near[0] & near[1] & (F.col("number_a") == F.col("number_b")) & (F.levenshtein("text_a", "text_b", EDITS) >= 0))
            .select(F.col("first_id_a").alias("a"), F.col("first_id_b").alias("b")))


def linked_ids(registered: DataFrame) -> DataFrame:
    """(customer_id, group_id, ids): every id that belongs with another one.

    ``registered`` has customer_id, address, latitude and longitude, all text.  Two
    registrations match if their latitudes and longitudes differ by at most ``NEAR`` and their
    addresses, in lower case and without spaces, begin with the same digits (or none) and are
    at most ``EDITS`` edits apart.  Ids belong together if their registrations match, directly
    or through other ids; ``group_id`` is the least of them and ``ids`` their number.

    Equal registrations are compared with others once, however many ids share them.  Rows with
    a null, or with coordinates that aren't numbers, match nothing.
    """
    spark = registered.sparkSession
    text = F.lower(F.replace("address", F.lit(" "), F.lit("")))
    rows = registered.select("customer_id", text.alias("text"), *[F.col(c).try_cast(DEGREES).alias(c[:3]) for c in ("latitude", "longitude")])
    rows = rows.dropna().withColumn("site", F.xxhash64("text", "lat", "lon"))
    rows = store(rows.distinct(), fresh_dir(spark, "registrations"))
    sites = rows.groupBy("site", "text", "lat", "lon").agg(F.min("customer_id").alias("first_id"))
    sites = store(sites.withColumn("number", F.regexp_extract("text", "^[0-9]*", 0)), fresh_dir(spark, "sites"))
    shared = rows.join(sites, ["site", "text", "lat", "lon"]).select(F.col("first_id").alias("a"), F.col("customer_id").alias("b"))
    groups = store(connected_groups(matching_sites(sites).unionByName(shared)), fresh_dir(spark, "groups"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("ids"))
    return groups.join(sizes, "group").select(F.col("id").alias("customer_id"), F.col("group").alias("group_id"), "ids")
