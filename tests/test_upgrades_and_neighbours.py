"""The upgrade plan and the nearest-neighbour search against brute force."""

import math
import os
import random

import pytest

from areatiers.operators import nearest, upgrades
from areatiers.plans import analytics

from tests.conftest import data_root, duck, tables_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), d))]


def greedy(reach: dict[str, set], picks: int) -> list[tuple]:
    plan, lifted = [], set()
    for step in range(1, picks + 1):
        best = min(reach, key=lambda b: (-len(reach[b] - lifted), b), default=None)
        if best is None or not reach[best] - lifted:
            break
        new = len(reach[best] - lifted)
        lifted |= reach[best]
        plan.append((step, best, new, len(lifted)))
    return plan


@pytest.mark.parametrize("data", DATASETS)
def test_plan_equals_plain_greedy_choice(spark, data):
    d = tables_dir(data)
    rows = duck(d).execute("""
        SELECT DISTINCT business_id, customer_id FROM products
        WHERE product_tier = 1 AND product_max_power >= 100 AND product_min_power >= 50
          AND customer_id IN (SELECT customer_id FROM customer_locations WHERE customer_flag = 'True')
          AND customer_id NOT IN (SELECT customer_id FROM products WHERE customer_id IS NOT NULL AND product_tier = 1
                                  AND product_max_power >= 1000 AND product_min_power >= 200)""").fetchall()
    reach = {}
    for business, customer in rows:
        reach.setdefault(business, set()).add(customer)
    expected = greedy(reach, 10)
    assert len(expected) == 10
    assert [tuple(r) for r in analytics.business_upgrade_plan(spark, d).collect()] == expected


def test_plan_with_ties_and_few_followed_businesses(spark, monkeypatch):
    monkeypatch.setattr(upgrades, "FOLLOWED", 3)
    dice = random.Random(1)
    reach = {f"b{i}": {str(c) for c in dice.sample(range(60), dice.randrange(1, 9))} for i in range(30)}
    rows = spark.createDataFrame([(b, c) for b, of in reach.items() for c in of], "business_id string, customer_id string")
    assert [tuple(r) for r in upgrades.upgrade_plan(rows, 40).collect()] == greedy(reach, 40)
    assert upgrades.upgrade_plan(rows.limit(0), 5).count() == 0


def distance(a, b):
    (lat, lon), (other_lat, other_lon) = ([math.radians(v) for v in p] for p in (a, b))
    part = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def test_neighbours_over_poles_and_date_line(spark):
    dice = random.Random(2)
    places = [(89.9, 10.0, "north"), (-89.9, 10.0, "south"), (5.0, 179.9, "east"), (40.0, -100.0, "tie b"), (40.0, -100.0, "tie a")]
    places += [(40.001, -100.0005, "same distance 2"), (40.001, -99.9995, "same distance 1")]
    places += [(dice.uniform(-60, 60), dice.uniform(-180, 180), f"p{i}") for i in range(150)]
    places += [(30 + dice.uniform(0, 0.05), 20 + dice.uniform(0, 0.05), f"town{i}") for i in range(400)]
    points = [(89.9, -170.0), (-89.0, -170.0), (5.0, -179.9), (40.0, -100.0), (40.001, -100.0), (90.0, 1.0), (-90.0, 180.0), (30.02, 20.02)]
    points += [(math.degrees(math.asin(dice.uniform(-1, 1))), dice.uniform(-180, 180)) for _ in range(100)]
    found = nearest.nearest(spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame(places, "lat double, lon double, name string"), "name")
    got = {(r["lat"], r["lon"]): (r["name"], r["distance_km"]) for r in found.collect()}
    assert len(got) == len(points)
    for point in points:
        km, name = min((round(distance(point, p[:2]), 9), p[2]) for p in places)
        assert got[point][0] == name and got[point][1] == pytest.approx(km, abs=1e-6), point
    assert got[40.001, -100.0][0] == "same distance 1"


def test_customers_whom_nobody_can_place(spark):
    rows = [("a", "10", "20", None), ("a", "10", "20", None), ("b", "0", "20", ""), ("c", " 10 ", "1e1", None), ("d", "10", "20", "12345")]
    customers = spark.createDataFrame(rows, "customer_id string, latitude string, longitude string, GEOID string")
    got = nearest.locate_by_neighbour(customers).collect()
    assert sorted(r["customer_id"] for r in got) == ["a", "a", "b", "c"]
    assert all(r["nearest_geoid"] is None and r["distance_km"] is None for r in got)
