"""Connected groups of nearby points, found without forming the pairs of crowded places.

Points are dealt into cubes so small that any two points of one cube lie within the radius. The
points of a cube are therefore linked through one representative, however many they are. Cubes whose
representatives lie within the radius are linked as well. Only neighbouring cubes that are still in
different groups after that compare their points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..sources.tables import stored
from .graph import connected_components
from .spatial import radius_pairs


def cube_of(lat: Column, lon: Column, radius_km: float) -> Column:
    """The cube that holds a point of the sphere; its diagonal is just under ``radius_km`` as an arc."""
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    side = chord / math.sqrt(3) * (1 - 1e-9)
    la, lo = F.radians(lat), F.radians(lon)
    axes = {"x": F.cos(la) * F.cos(lo), "y": F.cos(la) * F.sin(lo), "z": F.sin(la)}
    return F.struct(*(F.floor(a * F.lit(EARTH_RADIUS_KM / side)).alias(n) for n, a in axes.items()))


def nearby_components(vertices: DataFrame, points: DataFrame, radius_km: float, group: tuple[str, ...] = ()) -> DataFrame:
    """``(id, component)`` for every vertex of ``vertices(id)``, named by the smallest id in it.

    Two vertices are linked when ``points(id, lat, lon, *group)`` has them within ``radius_km``
    (inclusive) of each other with equal ``group`` columns. A vertex may be listed in several groups.
    """
    placed = points.select("id", "lat", "lon", *group, cube_of(F.col("lat"), F.col("lon"), radius_km).alias("cube"))
    cubes = placed.groupBy(*group, "cube").agg(F.min_by(F.struct("id", "lat", "lon"), "id").alias("first"))
    cubes = stored(cubes.select(*group, "cube", F.col("first.id").alias("head"), "first.lat", "first.lon"), "cubes")
    members = stored(placed.join(cubes.select(*group, "cube", "head"), [*group, "cube"]).drop("cube"), "cube-members")

    # Points within the radius of each other have representatives within three times the radius.
    heads = cubes.select("head", "lat", "lon", *group)
    near = radius_pairs(heads, heads, 3 * radius_km * (1 + 1e-9), "head", "head", extra_key=group)
    near = stored(near.where(F.col("left_id") < F.col("right_id")), "cube-pairs")
    links = members.select(F.col("id").alias("src"), F.col("head").alias("dst")).unionByName(
        near.where(F.col("distance_km") <= radius_km).select(F.col("left_id").alias("src"), F.col("right_id").alias("dst"))
    )
    first = connected_components(vertices, links)

    apart = (
        near.where(F.col("distance_km") > radius_km)
        .join(first.select(F.col("id").alias("left_id"), F.col("component").alias("src")), "left_id")
        .join(first.select(F.col("id").alias("right_id"), F.col("component").alias("dst")), "right_id")
        .where(F.col("src") != F.col("dst"))
        .join(heads.select(F.col("head").alias("right_id"), F.col("lat").alias("hlat"), F.col("lon").alias("hlon"), *group), ["right_id", *group])
    )
    side = lambda name, lat, lon: members.select(F.col("head").alias(name), F.col("lat").alias(lat), F.col("lon").alias(lon), *group).distinct()
    # A point with a partner in the other cube lies within twice the radius of its representative.
    facing = apart.join(side("left_id", "alat", "alon"), ["left_id", *group]).where(
        haversine_km("alat", "alon", "hlat", "hlon") <= 2 * radius_km * (1 + 1e-9)
    )
    bridges = facing.join(side("right_id", "blat", "blon"), ["right_id", *group]).where(
        haversine_km("alat", "alon", "blat", "blon") <= radius_km
    )
    whole = connected_components(first.select(F.col("component").alias("id")), bridges.select("src", "dst"))
    return first.join(whole.toDF("component", "whole"), "component").select("id", F.col("whole").alias("component"))
