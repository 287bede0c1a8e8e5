"""Groups of nearby points against brute force, and in one very crowded place."""

import random

from pyspark.sql import functions as F

from searchlink.operators.clusters import nearby_components
from tests.test_cities import components, haversine


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    centres = [(0.0, 179.99), (0.0, -179.99), (89.99, 10.0), (47.0, 8.0)]
    rows = []
    for i in range(400):
        lat, lon = centres[i % 4]
        rows.append((i, min(90.0, lat + draw.uniform(-0.15, 0.15)), (lon + draw.uniform(-0.15, 0.15) + 180) % 360 - 180, draw.choice("ab")))
    edges = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[3] == b[3] and haversine(a[1:3], b[1:3]) <= 2.0]
    points = spark.createDataFrame(rows, "id long, lat double, lon double, kind string")
    got = dict(nearby_components(points.select("id"), points, 2.0, ("kind",)).collect())
    want = components([r[0] for r in rows], edges)
    assert got == want
    assert 2 < len(set(want.values())) < 400


def test_crowded_place_forms_no_pairs(spark):
    """All pairs of 200,000 points in one spot would be 20 billion rows."""
    points = spark.range(200_000).select("id", (F.lit(10.0) + F.rand(1) / 1000).alias("lat"), (F.lit(20.0) + F.rand(2) / 1000).alias("lon"))
    far = spark.createDataFrame([(200_000, 11.0, 20.0)], "id long, lat double, lon double")
    points = points.union(far)
    sizes = nearby_components(points.select("id"), points, 3.0).groupBy("component").count().collect()
    assert sorted(map(tuple, sizes)) == [(0, 200_000), (200_000, 1)]
