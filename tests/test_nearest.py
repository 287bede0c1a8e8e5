"""Nearest neighbours at any distance, against plain Python."""

import math
import random

import pytest

from searchlink.operators import nearest
from searchlink.plans import cities as C
from tests.oracle import assert_same


def distance(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("radius_km,include_self", [(C.FARTHEST_KM, True), (C.FARTHEST_KM, False), (400.0, True)])
def test_every_point_finds_its_nearest(spark, monkeypatch, radius_km, include_self):
    monkeypatch.setattr(nearest, "LEAF_POINTS", 8)
    monkeypatch.setattr(nearest, "PART_VISITS", 40)
    rnd = random.Random(5)
    # Points made up for the test: a country, the whole world with poles and antimeridian, and one crowded spot.
    right = [(i, rnd.uniform(25, 49), rnd.uniform(-124, -69)) for i in range(300)] + [(i, 30.0, -100.0) for i in range(300, 340)]
    left = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(200)] + right[200:]
    left += [(900, 90.0, 0.0), (901, -90.0, 5.0), (902, 10.0, 180.0), (903, 10.0, -180.0)]
    table = lambda rows: spark.createDataFrame(rows, "id long, lat double, lon double")
    got = {}
    for r in nearest.nearest_k(table(left), table(right), radius_km, 3, include_self=include_self).collect():
        got.setdefault(r.left_id, {})[r["rank"]] = r.right_id
    want = {}
    for a in left:
        near = sorted((round(distance(a, b), 6), b[0]) for b in right if distance(a, b) <= radius_km and (include_self or a[0] != b[0]))
        if near:
            want[a[0]] = {i + 1: b for i, (_, b) in enumerate(near[:3])}
    assert got == want


def test_far_cities_visit_few_leaves(spark, sf001, monkeypatch):
    """Most cities lie an ocean away from all places and must not meet a large part of them."""
    monkeypatch.setattr(nearest, "LEAF_POINTS", 4)
    places = nearest.with_leaf(C.settlements(spark, sf001).select("geonameid", "lat", "lon"))
    cities = C.city_points(spark, sf001).selectExpr("city_id AS left_id", "lat", "lon")
    n_leaves, visits = places.select("leaf").distinct().count(), nearest.leaf_visits(cities, places, 3, C.FARTHEST_KM).count()
    assert n_leaves > 100
    assert visits < 0.1 * n_leaves * cities.count(), (visits, n_leaves, cities.count())


def test_places_of_cities_match_sql(spark, sf001):
    assert_same(C.world_city_nearest_places(spark, sf001), sf001, C.WORLD_CITY_NEAREST_PLACES_SQL)


def test_larger_radius_adds_no_visits_in_a_crowded_town(spark):
    """The nearest points of a crowded town are close by, however far the search may go."""
    rnd = random.Random(3)
    # A town made up for the test, less than 3 km across.
    town = [(i, 45 + rnd.uniform(0, 0.018), 8 + rnd.uniform(0, 0.018)) for i in range(16_000)]
    points = spark.createDataFrame(town, "left_id long, lat double, lon double")
    leaves = nearest.with_leaf(points).localCheckpoint()
    near, far = (nearest.leaf_visits(points, leaves, 10, radius).count() for radius in (3.0, 300.0))
    assert near == far < len(town) * leaves.select("leaf").distinct().count() / 2
