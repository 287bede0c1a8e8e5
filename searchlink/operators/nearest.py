"""The nearest points of another table, exact and at any distance.

Points to be found are dealt to leaves: strips of longitude, each cut by latitude, all holding about as
many points. The boxes around the leaves tell every searching point how far its ``k`` nearest can be at
most, so it visits only leaves that begin within that reach, mostly one or a few. Leaves that many points
visit are searched in several parts. No grid depends on the radius, and no point meets a whole table.

Boxes and first comparisons are made in space, along straight lines; what leaves a leaf is then measured
on the sphere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..sources.tables import stored
from .topk import top_k_per_group

#: Leaves hold so many points on average, unless that takes more than ``MOST_STRIPS`` squared leaves.
LEAF_POINTS, MOST_STRIPS = 256, 32
#: Visits that one part of a leaf answers, on average.
PART_VISITS = 50_000
#: Distances that are compared at a time.
BLOCK = 1 << 20
#: Six millimetres on a sphere of radius one: more than rounding can hide.
SLACK = 1e-9


def in_space(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points of the sphere of radius one, one row for each of ``x``, ``y`` and ``z``."""
    la, lo = np.radians(lat), np.radians(lon)
    return np.stack((np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)))


def chord(radius_km: float) -> float:
    """The straight line between two points ``radius_km`` apart, on a sphere of radius one."""
    return 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)


def with_leaf(points: DataFrame) -> DataFrame:
    """``points(lat, lon, ...)`` with the number of their ``leaf``."""
    strips = min(MOST_STRIPS, math.ceil(math.sqrt(points.count() / LEAF_POINTS)))
    if strips < 2:
        return points.withColumn("leaf", F.lit(0))
    cuts = [i / strips for i in range(1, strips)]
    passed = lambda value, bounds: F.size(F.filter(bounds, lambda b: b < F.col(value)))
    meridians = points.select(F.percentile_approx("lon", cuts)).first()[0]
    dealt = points.withColumn("strip", passed("lon", F.lit(meridians)))
    parallels = dealt.groupBy("strip").agg(F.percentile_approx("lat", cuts).alias("parallels"))
    leaf = F.col("strip") * strips + passed("lat", F.col("parallels"))
    return dealt.join(F.broadcast(parallels), "strip").withColumn("leaf", leaf).drop("strip", "parallels")


def leaf_visits(points: DataFrame, leaves: DataFrame, k: int, radius_km: float) -> DataFrame:
    """``left_id, lat, lon, leaf, reach``: the leaves that can hold some of the ``k`` nearest points.

    ``reach`` is a straight distance that the ``k`` nearest don't exceed."""
    la, lo = F.radians("lat"), F.radians("lon")
    axes = (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))
    boxes = leaves.groupBy("leaf").agg(F.count(F.lit(1)), *(side(a) for side in (F.min, F.max) for a in axes)).collect()
    names, held = (np.array([b[i] for b in boxes], np.int64) for i in (0, 1))
    low, high = (np.array([b[i : i + 3] for b in boxes], np.float64).reshape(-1, 3).T for i in (2, 5))
    widest = chord(radius_km) + SLACK

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK // max(len(names), 1))
        for batch in batches:
            space = in_space(batch["lat"].to_numpy(), batch["lon"].to_numpy())
            for start in range(0, batch.num_rows if len(names) else 0, step):
                nearest, farthest = 0.0, 0.0
                for axis in range(3):
                    below, above = (side[axis] - space[axis, start : start + step, None] for side in (low, high))
                    nearest = nearest + np.maximum(np.maximum(below, -above), 0) ** 2
                    farthest = farthest + np.maximum(-below, above) ** 2
                reach = np.full(len(nearest), widest)
                if (held >= k).any():
                    reach = np.minimum(reach, np.sqrt(farthest[:, held >= k].min(axis=1)) + SLACK)
                rows, found = np.nonzero(np.sqrt(nearest) <= reach[:, None] + SLACK)
                visits = batch.slice(start, step).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*visits.columns, pa.array(names[found].astype(np.int32)), pa.array(reach[rows])], names=[*visits.schema.names, "leaf", "reach"])

    kind = points.schema["left_id"].dataType.simpleString()
    return points.mapInArrow(visit, f"left_id {kind}, lat double, lon double, leaf int, reach double")


def search_leaf(visits: pa.Table, leaf: pa.Table, k: int, include_self: bool) -> pa.Table:
    """Each visitor with the ``k`` nearest points of the leaf and those that may be as near."""
    visits, leaf = visits.sort_by("lat"), leaf.sort_by("rlat")
    lat, reach = visits["lat"].to_numpy(), visits["reach"].to_numpy()
    # A point within reach is no farther off in latitude.
    width = np.degrees(2 * np.arcsin(np.minimum(reach / 2, 1.0))) + 1e-6
    starts = np.searchsorted(leaf["rlat"].to_numpy(), lat - width)
    ends = np.searchsorted(leaf["rlat"].to_numpy(), lat + width, "right")
    a, b = in_space(lat, visits["lon"].to_numpy()), in_space(leaf["rlat"].to_numpy(), leaf["rlon"].to_numpy())
    own = None if include_self else (visits["left_id"].to_numpy(), leaf["right_id"].to_numpy())
    rows, found, at = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    while at < len(lat):
        step = max(1, min(256, BLOCK // max(1, leaf.num_rows)))
        some = slice(at, at + step)
        first, last = starts[some].min(), ends[some].max()
        if last > first:
            apart = sum((a[axis, some, None] - b[axis, first:last]) ** 2 for axis in range(3))
            if own:
                apart[own[0][some, None] == own[1][first:last]] = np.inf
            limit = reach[some]
            if last - first > k:
                limit = np.minimum(limit, np.sqrt(np.partition(apart, k - 1, axis=1)[:, k - 1]) + SLACK)
            row, hit = np.nonzero(apart <= limit[:, None] ** 2)
            rows.append(row + at)
            found.append(hit + first)
        at += step
    visitors, hits = visits.select(["left_id", "lat", "lon"]).take(pa.array(np.concatenate(rows))), leaf.select(["right_id", "rlat", "rlon"]).take(pa.array(np.concatenate(found)))
    return pa.table([*visitors.columns, *hits.columns], names=[*visitors.column_names, *hits.column_names])


def nearest_k(
    left: DataFrame, right: DataFrame, radius_km: float, k: int, left_id: str = "id", right_id: str = "id", include_self: bool = True
) -> DataFrame:
    """``left_id, right_id, distance_km, rank``: each left point's ``k`` nearest right points within
    ``radius_km``, by distance rounded to six decimals, then id; exact.

    Of the right points with the same coordinates, only the ``k + 1`` lowest ids can be among the answers
    and take part, so crowded spots cost no more than others.
    """
    points = left.select(F.col(left_id).alias("left_id"), "lat", "lon")
    sites = top_k_per_group(right.select(F.col(right_id).alias("right_id"), "lat", "lon"), ["lat", "lon"], [F.col("right_id").asc()], k + 1, "place")
    leaves = stored(with_leaf(stored(sites.drop("place"), "sites")), "leaves")
    visits = stored(leaf_visits(points, leaves, k if include_self else k + 1, radius_km), "leaf-visits")

    parts = F.broadcast(visits.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / PART_VISITS).cast("int").alias("parts")))
    dealt = visits.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("left_id", "lat", "lon"), "parts").cast("int")).drop("parts")
    copies = leaves.select("right_id", F.col("lat").alias("rlat"), F.col("lon").alias("rlon"), "leaf").join(parts, "leaf")
    copies = copies.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    kinds = {c: df.schema[c].dataType.simpleString() for df, c in ((points, "left_id"), (sites, "right_id"))}
    near = dealt.groupBy("leaf", "part").cogroup(copies.groupBy("leaf", "part")).applyInArrow(
        lambda some, leaf: search_leaf(some, leaf, k, include_self),
        f"left_id {kinds['left_id']}, lat double, lon double, right_id {kinds['right_id']}, rlat double, rlon double",
    )
    near = near.select("left_id", "right_id", haversine_km("lat", "lon", "rlat", "rlon").alias("distance_km")).where(F.col("distance_km") <= radius_km)
    return top_k_per_group(near, ["left_id"], [F.round("distance_km", 6).asc(), F.col("right_id").asc()], k)
