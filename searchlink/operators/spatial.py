"""Distance joins between point tables.

Points are cut into a grid of latitude bands ``h`` degrees tall, ``h`` being the search
radius as an angle. A band holds ``floor(360 * cos(phi) / h)`` columns, ``phi`` being its most
poleward latitude, so every cell is at least ``h`` wide and polar bands have few columns.
A left point is expanded into the cells its circle can reach: at most three bands and, in
each, the columns covering ``lon +- asin(sin(r) / cos(phi))`` (wrapping across the
antimeridian with ``pmod``; every column when the circle contains a pole). The expansion is
then an equi-join on ``(band, column)`` followed by an exact haversine filter, so no pair of
far-apart points is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from .topk import top_k_per_group


def _band_cols(band: Column, h: float) -> Column:
    lo = F.lit(-90.0) + band.cast("double") * F.lit(h)
    hi = F.least(lo + F.lit(h), F.lit(90.0))
    far = F.greatest(F.abs(lo), F.abs(hi))
    return F.greatest(F.floor(F.lit(360.0) * F.cos(F.radians(far)) / F.lit(h)), F.lit(1)).cast("int")


def _n_bands(h: float) -> int:
    return max(1, math.ceil(180.0 / h))


def _band_of(lat: Column, h: float) -> Column:
    return F.least(F.floor((lat + F.lit(90.0)) / F.lit(h)).cast("int"), F.lit(_n_bands(h) - 1))


def _col_of(lon: Column, n_cols: Column) -> Column:
    c = F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n_cols).cast("int")
    return F.least(c, n_cols - 1)


def angular_radius_deg(radius_km: float) -> float:
    return math.degrees(radius_km / EARTH_RADIUS_KM)


def with_cell(points: DataFrame, radius_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Attach the grid cell ``(_band, _col)`` of each point."""
    h = angular_radius_deg(radius_km)
    band = _band_of(F.col(lat), h)
    return points.withColumn("_band", band).withColumn("_col", _col_of(F.col(lon), _band_cols(F.col("_band"), h)))


def with_cover(points: DataFrame, radius_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row per point and grid cell its circle of ``radius_km`` can reach."""
    h = angular_radius_deg(radius_km)
    r = math.radians(h)
    nb = _n_bands(h)
    la, lo = F.col(lat), F.col(lon)
    # A relative margin keeps points lying exactly on the circle inside the cover.
    reach = h * (1 + 1e-9)
    b0 = F.greatest(_band_of(la - F.lit(reach), h), F.lit(0))
    b1 = F.least(_band_of(la + F.lit(reach), h), F.lit(nb - 1))
    rows = points.withColumn("_band", F.explode(F.sequence(b0, b1)))
    band_lo = F.lit(-90.0) + F.col("_band").cast("double") * F.lit(h)
    band_hi = F.least(band_lo + F.lit(h), F.lit(90.0))
    # Most poleward latitude of the circle inside this band.
    seg_lo = F.greatest(band_lo, la - F.lit(reach))
    seg_hi = F.least(band_hi, la + F.lit(reach))
    far = F.least(F.greatest(F.abs(seg_lo), F.abs(seg_hi)), F.lit(90.0))
    cosf = F.cos(F.radians(far))
    pole = (la + F.lit(reach) >= F.lit(90.0)) | (la - F.lit(reach) <= F.lit(-90.0)) | (cosf <= F.lit(math.sin(r)))
    dlon = F.degrees(F.asin(F.least(F.lit(math.sin(r)) / cosf, F.lit(1.0)))) * F.lit(1 + 1e-9) + F.lit(1e-12)
    n = _band_cols(F.col("_band"), h)
    c0 = F.floor((lo - dlon + F.lit(180.0)) / F.lit(360.0) * n).cast("int")
    c1 = F.floor((lo + dlon + F.lit(180.0)) / F.lit(360.0) * n).cast("int")
    every = pole | ((c1 - c0 + 1) >= n)
    cols = F.when(every, F.sequence(F.lit(0), n - 1)).otherwise(
        F.transform(F.sequence(c0, c1), lambda c: F.pmod(c, n))
    )
    return rows.withColumn("_col", F.explode(F.array_distinct(cols)))


def radius_pairs(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_id: str = "id",
    right_id: str = "id",
    lat: str = "lat",
    lon: str = "lon",
    extra_key: tuple[str, ...] = (),
) -> DataFrame:
    """``(left_id, right_id, distance_km)`` for every pair within ``radius_km`` (inclusive).

    ``extra_key`` columns, present on both sides, must also be equal (for blocking).
    """
    lcov = with_cover(left.select(F.col(left_id).alias("_lid"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), *extra_key),
                      radius_km, "_lat", "_lon")
    rcell = with_cell(right.select(F.col(right_id).alias("_rid"), F.col(lat).alias("_rlat"), F.col(lon).alias("_rlon"), *extra_key),
                      radius_km, "_rlat", "_rlon")
    cand = lcov.join(rcell, ["_band", "_col", *extra_key])
    dist = haversine_km("_lat", "_lon", "_rlat", "_rlon")
    return cand.withColumn("distance_km", dist).where(F.col("distance_km") <= F.lit(radius_km)).select(
        F.col("_lid").alias("left_id"), F.col("_rid").alias("right_id"), "distance_km", *extra_key
    )


def nearest_within(
    pairs: DataFrame, k: int | None, include_self: bool = True
) -> DataFrame:
    """Rank each left point's partners by distance rounded to six decimals, then id; keep
    the first ``k`` (all when ``k`` is None)."""
    if not include_self:
        pairs = pairs.where(F.col("left_id") != F.col("right_id"))
    order = [F.round("distance_km", 6).asc(), F.col("right_id").asc()]
    if k is None:
        w = Window.partitionBy("left_id").orderBy(*order)
        return pairs.withColumn("rank", F.row_number().over(w).cast("long"))
    return top_k_per_group(pairs, ["left_id"], order, k)
