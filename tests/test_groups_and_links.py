"""Groups of linked ids, nearly equal registrations and close points against brute force."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from areatiers.operators import groups, linkage, power_shift, proximity, publication
from areatiers.plans import analytics, audits

from tests.conftest import data_root, duck, tables_dir
from tests.test_upgrades_and_neighbours import distance

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), d))]


def joined(ids, pairs) -> dict:
    """Each id's least linked id."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in parent}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_chains_stars_and_repeated_links(spark):
    dice = random.Random(3)
    chain = list(range(300))
    dice.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(i, i + 1) for i in range(1000, 1200)]
    pairs += [(2500, 2000 + i) for i in range(300)] + [(2500, 2001)] * 5 + [(3000, 3000)]
    pairs += [tuple(dice.sample(range(4000, 4400), 2)) for _ in range(180)]
    rows = spark.createDataFrame([*pairs, (None, 1), (5000, None)], "a long, b long")
    expected = joined({i for p in pairs for i in p} - {3000}, [p for p in pairs if p[0] != p[1]])
    got = [tuple(r) for r in groups.connected_groups(rows).collect()]
    assert len(got) == len(expected) and dict(got) == expected
    assert groups.connected_groups(rows.limit(0)).count() == 0


def test_registrations_at_the_edges_of_a_match(spark):
    """Short made-up addresses, so that edits fall at every place, lengths of 0 included."""
    dice = random.Random(4)
    texts = ["", "a", "7 Long " + "note " * 400, "7 long " + "note " * 399 + "nte"]
    for _ in range(70):
        text = dice.choices("abcdefgh 1", k=dice.randrange(2, 13))
        for _ in range(4):
            copy = list(text)
            for _ in range(dice.randrange(4)):
                at = dice.randrange(len(copy) + 1)
                copy[at:at + dice.randrange(2)] = dice.choice(["", "x", "1"])
            texts.append("".join(copy))
    # Around a cell's border and the equator.
    rows = [(f"c{dice.randrange(2000)}", t, f"{dice.choice((0, 49990, -50, 99)) / 1e4 + dice.randrange(12) / 1e4:.4f}", f"{-90 + dice.randrange(9) / 1e4:.4f}")
            for t in texts]
    table = spark.createDataFrame([*rows, *rows[:20], ("n", None, "1.0", "1.0"), ("m", "x", "west", "1.0"), (None, "x", "1.0", "1.0")],
                                  "customer_id string, address string, latitude string, longitude string")
    pairs = []
    for (a, s, *p), (b, t, *q) in itertools.combinations(rows, 2):
        s, t = (x.lower().replace(" ", "") for x in (s, t))
        number = [x[:len(x) - len(x.lstrip("0123456789"))] for x in (s, t)]
        near = all(abs(round(float(x) * 1e4) - round(float(y) * 1e4)) <= 5 for x, y in zip(p, q))
        if a != b and near and number[0] == number[1] and abs(len(s) - len(t)) <= 2 and edits(s, t) <= 2:
            pairs.append((a, b))
    group = joined({i for p in pairs for i in p}, pairs)
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    assert len(sizes) > 3
    assert sorted(tuple(r) for r in linkage.linked_ids(table).collect()) == sorted((i, g, sizes[g]) for i, g in group.items())


@pytest.mark.parametrize("data", DATASETS)
def test_no_customer_is_linked_for_rows_that_are_not_fit(spark, data):
    fit = {r[0] for r in duck(tables_dir(data)).execute(
        "SELECT customer_id FROM customer_locations WHERE customer_flag = 'True' AND address <> ''").fetchall()}
    assert {r["customer_id"] for r in audits.linked_customer_ids(spark, tables_dir(data)).collect()} <= fit


def project_areas(points, metres, least):
    """``points``: (id, lat, lon)."""
    points = sorted(points, key=lambda p: p[1])
    pairs = []
    for i, a in enumerate(points):
        for b in itertools.takewhile(lambda b: b[1] - a[1] < metres / 1e5, points[i + 1:]):
            if distance(a[1:], b[1:]) * 1000 <= metres:
                pairs.append((a[0], b[0]))
    found = {}
    group = joined([p[0] for p in points], pairs)
    for p in points:
        found.setdefault(group[p[0]], []).append(p)
    return {g: (len(of), sum(p[1] for p in of) / len(of), sum(p[2] for p in of) / len(of)) for g, of in found.items() if len(of) >= least}


def assert_areas(df, expected):
    got = {r["area_id"]: tuple(r)[1:] for r in df.collect()}
    assert got.keys() == expected.keys()
    for area, values in expected.items():
        assert got[area] == pytest.approx(values, abs=1e-9), area


@pytest.mark.parametrize("data", DATASETS)
def test_project_areas_equal_brute_force(spark, data):
    rows = duck(tables_dir(data)).execute(r"""
        WITH placed AS (
            SELECT customer_id, updated_at, TRY_CAST(trim(latitude, ' ') AS DOUBLE) AS lat, TRY_CAST(trim(longitude, ' ') AS DOUBLE) AS lon
            FROM customer_locations WHERE customer_flag = 'True' AND customer_id IS NOT NULL
              AND regexp_full_match(trim(latitude, ' '), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(trim(longitude, ' '), '-?[0-9]+(\.[0-9]+)?'))
        SELECT customer_id, max((updated_at, lat, lon)) AS at FROM placed
        WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180 AND customer_id NOT IN (
            SELECT customer_id FROM products WHERE customer_id IS NOT NULL AND product_tier = 1 AND product_max_power >= 100 AND product_min_power >= 50)
        GROUP BY customer_id""").fetchall()
    points = [(i, *list(at.values() if isinstance(at, dict) else at)[1:]) for i, at in rows]
    expected = project_areas(points, 500, 5)
    assert expected
    assert_areas(analytics.upgrade_project_areas(spark, tables_dir(data)), expected)


def test_close_points_over_gaps_poles_and_the_date_line(spark):
    """Dense clusters whose gaps are a little under or over the limit, so cells must be split."""
    dice, points = random.Random(5), []
    degree = math.degrees(0.5 / 6371)   # 500 m
    for n, gap in enumerate((0.98, 0.9999, 1.0001, 1.02)):
        for side in (0, 1):
            edge = 10 * n + 5 + side * (gap + 0.3) * degree
            points += [(edge + (0.3 if side == 0 else 0) * degree, 20 + 0.05 * degree * side)]
            points += [(edge + dice.random() * 0.3 * degree, 20 + dice.uniform(-0.3, 0.3) * degree) for _ in range(60)]
    points += [(89.9999, 10.0), (89.9999, -170.0), (-60.0, 179.9999), (-60.0, -179.9999), (50.0, 50.0), (50.0, 50.0)]
    points += [(-30 + dice.random() * 40 * degree, 70 + dice.random() * 40 * degree) for _ in range(1500)]
    rows = [(f"{i:05}", *p) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "customer_id string, lat double, lon double")
    expected = project_areas(rows, 500, 1)
    assert len(expected) > 8
    assert_areas(proximity.areas_of_neighbours(table, 500), expected)
    assert proximity.areas_of_neighbours(table.limit(0), 500).count() == 0


def test_power_shift_of_files_with_and_without_powers(spark):
    rows = [("b", "1", 10, d) for d in (1, 2, 3)] + [("b", "2", 20, d) for d in (10, 20, 30)] + [("b", "2 too", 20, 2)]
    rows += [("b", "none", 30, None)] + [("b", "same", 40, d) for d in (1, 2, 3, 10, 20, 30, 2)] + [("c", "alone", 5, -1)]
    table = spark.createDataFrame(rows, "business_id string, source_file string, at long, product_max_power int")
    got = {r["source_file"]: tuple(r)[3:] for r in power_shift.power_shift_of_files(table.selectExpr("*", "timestamp_seconds(at) received_at")).collect()}
    assert got == {"1": (3, 0, None), "2": (3, 3, 1.0), "2 too": (1, 3, pytest.approx(1 / 3)), "none": (0, 7, None), "same": (7, 7, 0.0), "alone": (1, 0, None)}
    assert power_shift.power_shift_of_files(table.limit(0).selectExpr("*", "timestamp_seconds(at) received_at")).count() == 0


def test_customers_wait_for_a_larger_area(spark):
    codes = ["010010000010001"] * 3 + ["010010000010002"] * 2 + ["010010000019001"] + ["010030000010001"] * 2 + ["020010000010001"]
    table = spark.createDataFrame([(c, i % 3) for i, c in enumerate(codes)], "GEOID string, rank_all int")
    got = sorted(tuple(r)[:3] for r in publication.finest_areas(table, 3).collect())
    assert got == [("Blocks", "010010000010001", 3), ("Tracts", "01001000001", 3)]


def test_edited_addresses_meet_by_few_parts(spark):
    """Addresses made up for the test: every one at most two edits from another is found."""
    place = random.Random(7)
    texts = {"7abcdefghi", "7xabcdefgh", "7bcdefghix"}
    for _ in range(60):
        text = "7" + "".join(place.choices("abcd", k=9))
        texts.add(text)
        for _ in range(2):
            at = place.randrange(1, len(text))
            text = place.choice([text[:at] + text[at + 1:], text[:at] + "e" + text[at:], text[:at] + "e" + text[at + 1:]])
            texts.add(text)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(sorted(texts))], "site bigint, text string")
    sites = rows.selectExpr("site", "text", "cast(site as string) AS first_id", "'7' AS number",
                            "cast(1 AS decimal(24,12)) AS lat", "cast(2 AS decimal(24,12)) AS lon").persist()
    near = rows.alias("a").join(rows.alias("b"), F.expr("a.site < b.site AND levenshtein(a.text, b.text) <= 2"))
    expected = {(str(a), str(b)) for a, b in near.select("a.site", "b.site").collect()}
    assert {tuple(sorted(r, key=int)) for r in linkage.matching_sites(sites).collect()} == expected
    assert len(linkage.SHIFTS[0]) == 2
