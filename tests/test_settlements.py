"""Pairing of settlements and unlimited nearest-neighbour search against plain comparisons of all pairs."""
from searchlink.plans import cities
from searchlink.sources.tables import read_table

from .oracle import assert_same


def test_nearest_places_match_sql(spark, sf0001):
    assert_same(cities.world_city_nearest_places(spark, sf0001), sf0001, cities.WORLD_CITY_NEAREST_PLACES_SQL)


def test_pairs_at_one_spot_are_picked_in_order_of_ids(spark):
    pairs = spark.createDataFrame([(a, b, 0.0) for a in (1, 2, 3) for b in (7, 8)], "left_id long, right_id long, distance_km double")
    assert {(r.left_id, r.right_id) for r in cities.nearest_first_matching(pairs).collect()} == {(1, 7), (2, 8)}
