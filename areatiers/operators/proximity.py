"""Groups of points that lie close together, directly or through chains of others.

Points are placed on a unit sphere and dealt to cubic cells so small that all points of one
are close to each other.  So whole cells are grouped, not points.  Two cells are mostly joined by one
point of each, or through other cells.  Only where neither holds are they split into smaller
ones, of which those too far apart are dropped, until two close points are found or none can be.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.operators.groups import connected_groups
from areatiers.operators.nearest import AXES, EARTH_KM, SLACK, coordinates, great_circle_km, on_sphere
from areatiers.sources.stored import fresh_dir, store

SPLIT = 4       # parts of a cell's side
STEPS = 5       # a side of 290 m is down to 30 cm then, and points themselves are compared


def _cell(side: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / side).alias(axis) for axis in AXES])


def _within(km: float, a: str = "a", b: str = "b") -> Column:
    """Whether one point of ``a`` and one of ``b`` are close."""
    return great_circle_km(*[F.col(f"{side}.some.{c}") for side in (a, b) for c in ("lat", "lon")]) <= km


def _cells(places: DataFrame, *keys) -> DataFrame:
    """``keys`` and ``box``: one of a cell's points, and how far its points reach."""
    reach = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))]
    found = places.groupBy(*keys).agg(F.min(F.struct("lat", "lon")).alias("some"), *reach)
    return found.select(*[c for c in found.columns if c != "some" and not c.startswith(("low_", "high_"))],
                        F.struct("some", *[f"{n}_{axis}" for axis in AXES for n in ("low", "high")]).alias("box"))


def _may_touch(chord: float) -> Column:
    """Whether the boxes ``a`` and ``b`` leave room for two close points."""
    gaps = [F.greatest(F.col(f"a.low_{x}") - F.col(f"b.high_{x}"), F.col(f"b.low_{x}") - F.col(f"a.high_{x}"), F.lit(0.0)) for x in AXES]
    return F.sqrt(sum((g * g for g in gaps), F.lit(0.0))) <= chord + SLACK


def _neighbours(cells: DataFrame) -> DataFrame:
    """Every two cells (first_a, a, first_b, b) near enough to hold close points, once."""
    steps = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(axis) for v, axis in zip(s, AXES)]) for s in steps])
    # Close points differ hardly at all in height, so neighbours lie along the surface.
    place = [F.col(f"box.low_{axis}") for axis in AXES]
    width = sum((F.abs(p) for p in place), F.lit(0.01))
    along = F.filter(offsets, lambda o: F.abs(sum((o[axis] * p for axis, p in zip(AXES, place)), F.lit(0.0))) <= width)
    there = cells.select(F.col("first").alias("first_a"), F.col("box").alias("a"), "cell", F.explode(along).alias("o"))
    there = there.withColumn("cell", F.struct(*[(F.col(f"cell.{axis}") + F.col(f"o.{axis}")).alias(axis) for axis in AXES])).drop("o")
    return there.join(cells.select("cell", F.col("first").alias("first_b"), F.col("box").alias("b")), "cell").drop("cell")


def _touching(open_pairs: DataFrame, places: DataFrame, side: float, km: float, chord: float) -> DataFrame:
    """(a, b): those of ``open_pairs`` (a, b: cells by their first id) with two close points."""
    spark = places.sparkSession
    pairs = open_pairs.withColumns({"in_a": F.lit(0).cast("long"), "in_b": F.lit(0).cast("long")})
    ends = open_pairs.select(F.col("a").alias("first")).union(open_pairs.select("b")).distinct()
    places = store(places.join(ends, "first", "left_semi").withColumn("part_0", F.lit(0).cast("long")), fresh_dir(spark, "open-places"))
    found = open_pairs.limit(0)
    for step in range(1, STEPS + 2):
        # Equal hashes of different parts only make a part larger, never lose a point.
        part = F.xxhash64(_cell(side / SPLIT ** step)) if step <= STEPS else F.xxhash64("lat", "lon")
        places = places.withColumn(f"part_{step}", part)
        parts = store(_cells(places, "first", F.col(f"part_{step - 1}").alias("whole"), F.col(f"part_{step}").alias("part")), fresh_dir(spark, "parts"))
        a, b = (parts.select(F.col("first").alias(s), F.col("whole").alias(f"in_{s}"), F.col("part").alias(f"part_{s}"), F.col("box").alias(f"box_{s}")) for s in "ab")
        both = pairs.join(a, ["a", "in_a"]).join(b, ["b", "in_b"])
        boxes = both.select(F.struct("a", "b").alias("pair"), "part_a", "part_b", F.col("box_a").alias("a"), F.col("box_b").alias("b")).where(_may_touch(chord))
        rest = store(boxes.select("pair.*", F.col("part_a").alias("in_a"), F.col("part_b").alias("in_b"), _within(km).alias("close")), fresh_dir(spark, "open-pairs"))
        close = rest.where("close").select("a", "b").distinct()
        found = found.unionByName(close)
        pairs = rest.drop("close").join(close, ["a", "b"], "left_anti")
        if pairs.isEmpty():
            break
    return found


def areas_of_neighbours(points: DataFrame, metres: float, least: int = 1) -> DataFrame:
    """(area_id, customers, latitude, longitude): groups of at least ``least`` points.

    ``points`` has one row per ``customer_id`` with ``lat`` and ``lon`` in degrees.  Points at
    most ``metres`` apart by great circle share a group, and so do all that chains of such
    pairs join.  ``area_id`` is a group's least id, and its place the mean of its points'.
    """
    spark, km = points.sparkSession, metres / 1000
    chord = 2 * math.sin(km / EARTH_KM / 2)
    side = chord / math.sqrt(3) * (1 - 1e-6)
    placed = store(on_sphere(points).withColumn("cell", _cell(side)), fresh_dir(spark, "points"))
    totals = placed.groupBy("cell").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    totals = store(totals, fresh_dir(spark, "cells"))
    cells = store(_cells(placed, "cell").join(totals.select("cell", "first"), "cell"), fresh_dir(spark, "boxes"))
    near = _neighbours(cells).where(_may_touch(chord))
    near = store(near.select(F.col("first_a").alias("a"), F.col("first_b").alias("b"), _within(km).alias("close")), fresh_dir(spark, "near-cells"))
    links = near.where("close").select("a", "b")
    groups = store(connected_groups(links), fresh_dir(spark, "groups"))

    def group_of(end: str) -> DataFrame:
        return groups.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))

    apart = near.where("not close").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    apart = store(apart.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"), fresh_dir(spark, "apart"))
    if not apart.isEmpty():
        places = placed.select("cell", "lat", "lon", *AXES).distinct().join(totals.select("cell", "first"), "cell").drop("cell")
        known = groups.select(F.col("id").alias("a"), F.col("group").alias("b"))
        groups = store(connected_groups(known.unionByName(_touching(apart, places, side, km, chord))), fresh_dir(spark, "groups"))
    areas = totals.join(groups, F.col("first") == F.col("id"), "left").groupBy(F.coalesce("group", "first").alias("area_id"))
    areas = areas.agg(F.sum("n").alias("customers"), (F.sum("lat") / F.sum("n")).alias("latitude"), (F.sum("lon") / F.sum("n")).alias("longitude"))
    return areas.where(F.col("customers") >= least)


def latest_places(customers: DataFrame) -> DataFrame:
    """(customer_id, lat, lon): where each customer's latest row with usable coordinates puts them.

    Ties go to the greatest latitude, then longitude.  Null ids are left out.
    """
    lat, lon, usable = coordinates("latitude", "longitude")
    rows = customers.where(F.col("customer_id").isNotNull() & usable).select("customer_id", F.struct("updated_at", lat.alias("lat"), lon.alias("lon")).alias("at"))
    return rows.groupBy("customer_id").agg(F.max("at").alias("at")).select("customer_id", "at.lat", "at.lon")
