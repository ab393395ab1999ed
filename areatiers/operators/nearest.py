"""The nearest neighbour of every point on the globe, found through nested cells.

Points are placed in space on a unit sphere, where a nearer point by great circle is also
nearer in a straight line, and neither the poles nor the date line are special.  Cubic cells
nest, each step splitting a cell's sides by ``SPLIT``.  A search goes down from the coarse
cells.  At each step it keeps only those that could still hold something nearer than the
nearest point known, so it follows a few cells however many points there are, and however far
away the nearest one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatiers.functions.text import decimal_text
from areatiers.sources.stored import fresh_dir, store

EARTH_KM = 6371.0
SPLIT_BITS = 3          # a cell's sides are split by 8
STEPS = 6               # the finest cells are about 50 m wide
AXES = ("x", "y", "z")
# Rounding in positions and distances stays far below this; on Earth it is 6 mm.
SLACK = 1e-9


def coordinates(latitude: str, longitude: str) -> tuple[Column, Column, Column]:
    """Both as numbers, and whether they are usable: plain decimals on the globe, neither zero."""
    texts = [F.trim(latitude), F.trim(longitude)]
    lat, lon = (F.when(decimal_text(t), t.cast("double")) for t in texts)
    usable = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & (lat != 0) & (lon != 0)
    return lat, lon, F.coalesce(usable, F.lit(False))


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The distance between two places in degrees, on a sphere."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    part = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def on_sphere(points: DataFrame) -> DataFrame:
    """``points`` (lat, lon) with their place x, y, z on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def cell(step: int) -> Column:
    """The number of the cell that holds a point after ``step`` splits."""
    per_side = 1 << SPLIT_BITS * step
    number = F.lit(0).cast("long")
    for axis in AXES:
        place = F.floor((F.col(axis) + 1) / 2 * per_side)
        number = F.shiftleft(number, SPLIT_BITS * STEPS) + F.least(F.greatest(place, F.lit(0)), F.lit(per_side - 1))
    return number


def squared_gap(step: int) -> Column:
    """The least squared distance that a point x, y, z can have from anything in ``cell``."""
    width, total = 2 / (1 << SPLIT_BITS * step), F.lit(0.0)
    for i, axis in enumerate(AXES):
        place = F.shiftright("cell", SPLIT_BITS * STEPS * (2 - i)).bitwiseAND((1 << SPLIT_BITS * STEPS) - 1)
        low = place * width - 1
        total = total + F.pow(F.greatest(low - F.col(axis), F.col(axis) - low - width, F.lit(0.0)), 2)
    return total


def cell_index(places: DataFrame) -> DataFrame:
    """(step, parent, cell, some): every cell that isn't empty, with one of its points."""
    steps = F.array(*[F.struct(F.lit(i).alias("step"), cell(i - 1).alias("parent"), cell(i).alias("cell")) for i in range(1, STEPS + 1)])
    cells = places.select(F.explode(steps).alias("at"), *AXES).groupBy("at").agg(F.min(F.struct(*AXES)).alias("some"))
    return cells.select("at.*", "some")


def nearest(points: DataFrame, places: DataFrame, label: str) -> DataFrame:
    """(lat, lon, ``label``, distance_km): the nearest of ``places`` for each distinct point.

    Both have ``lat`` and ``lon`` in degrees.  Of equally near places (to a micrometre) the
    one with the least ``label`` counts.  Without places there are no rows.
    """
    spark = points.sparkSession
    places = places.groupBy("lat", "lon").agg(F.min(label).alias(label))
    places = store(on_sphere(places).withColumn("cell", cell(STEPS)), fresh_dir(spark, "places"))
    index = store(cell_index(places), fresh_dir(spark, "cells"), sort_within=["step", "parent"])
    found = on_sphere(points.select("lat", "lon").distinct()).withColumn("cell", F.lit(0).cast("long"))
    for step in range(1, STEPS + 1):
        cells = index.where(F.col("step") == step).select(F.col("parent").alias("_parent"), F.col("cell").alias("_cell"), "some")
        near = found.join(cells, F.col("cell") == F.col("_parent")).drop("cell").withColumnRenamed("_cell", "cell")
        known = sum((F.pow(F.col(axis) - F.col(f"some.{axis}"), 2) for axis in AXES), F.lit(0.0))
        near = near.groupBy("lat", "lon", *AXES).agg(
            F.min(F.sqrt(known)).alias("reach"), F.collect_list(F.struct(F.sqrt(squared_gap(step)).alias("gap"), "cell")).alias("cells"))
        kept = F.filter("cells", lambda c: c["gap"] <= F.col("reach") + SLACK)
        found = store(near.select("lat", "lon", *AXES, F.explode(kept).alias("kept")).select("lat", "lon", *AXES, "kept.cell"),
                      fresh_dir(spark, "search"))
    others = places.select("cell", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), label)
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    best = F.min(F.struct(F.round("km", 9).alias("rounded"), label, "km")).alias("best")
    return (found.join(others, "cell").withColumn("km", distance).groupBy("lat", "lon").agg(best)
            .select("lat", "lon", f"best.{label}", F.col("best.km").alias("distance_km")))


def locate_by_neighbour(customers: DataFrame) -> DataFrame:
    """Customer rows without an area code, each with that of the nearest customer who has one.

    ``nearest_geoid`` and ``distance_km`` are null where a row's own coordinates aren't usable
    or no customer can lend a code; only codes of exactly 15 digits are lent.  Repeated rows
    are kept, and places where many customers live are searched from once.
    """
    lat, lon, usable = coordinates("latitude", "longitude")
    rows = customers.select("customer_id", "latitude", "longitude", "GEOID", F.when(usable, lat).alias("lat"), F.when(usable, lon).alias("lon"))
    lost = rows.where(F.col("GEOID").isNull() | (F.col("GEOID") == "")).drop("GEOID")
    known = rows.where(F.col("GEOID").rlike(r"^[0-9]{15}\z") & F.col("lat").isNotNull())
    found = nearest(lost.where(F.col("lat").isNotNull()), known.select("lat", "lon", "GEOID"), "GEOID")
    found = store(found, fresh_dir(customers.sparkSession, "neighbours"))
    return lost.join(found, ["lat", "lon"], "left").select(
        "customer_id", "latitude", "longitude", F.col("GEOID").alias("nearest_geoid"), "distance_km")
