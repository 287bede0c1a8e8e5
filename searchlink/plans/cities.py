"""Jobs over the world city list: point parsing, grid cells, radius linkage, nearest
neighbours, density clusters, duplicates and country facets; and place clusters of the
gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import geohash, parse_coordinate, quad_cell, valid_lat_lon
from ..functions.text import link_terms
from ..operators.cells import density_cells, in_box, load_cells, save_cells
from ..operators.clusters import nearby_components
from ..operators.mixture import Mixture, fit_mixture, match_probability
from ..operators.nearest import nearest_k
from ..operators.spatial import nearest_within, radius_pairs
from ..operators.topk import top_k
from ..sources.tables import Stopwatch, VERSION, append_run, append_timing, checkpoint_dir, read_runs, read_table, stored, work_dir

RADIUS_KM = 3.0
RUN_DAY = "2016-12-01"


def city_points(spark: SparkSession, base_dir: str, table: str = "world_cities") -> DataFrame:
    """``(city_id, lon, lat, city, country)`` for rows with usable coordinates."""
    wc = read_table(spark, base_dir, table)
    pts = wc.select(
        "city_id", parse_coordinate("Longitude").alias("lon"), parse_coordinate("Latitude").alias("lat"),
        F.col("City").alias("city"), F.col("Country").alias("country"),
    )
    return pts.where(valid_lat_lon(F.col("lat"), F.col("lon")))


def parse_city_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text coordinates turned into numeric points, longitude first; unusable rows dropped."""
    return city_points(spark, base_dir)


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
CITY_POINTS_SQL = rf"""
WITH t AS (SELECT city_id, trim(Longitude) AS lo, trim(Latitude) AS la, City, Country FROM world_cities),
p AS (
  SELECT city_id,
         CASE WHEN regexp_full_match(lo, {_NUM}) THEN TRY_CAST(lo AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(la, {_NUM}) THEN TRY_CAST(la AS DOUBLE) END AS lat, City, Country
  FROM t
)
SELECT city_id, lon, lat, City AS city, Country AS country FROM p
WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""
PARSE_CITY_POINTS_SQL = CITY_POINTS_SQL


def city_quad_cells(spark: SparkSession, base_dir: str, level: int = 9) -> DataFrame:
    """The level-9 quad grid cell of every valid point."""
    p = city_points(spark, base_dir)
    x, y, cell = quad_cell(F.col("lon"), F.col("lat"), level)
    return p.select("city_id", x.alias("cell_x"), y.alias("cell_y"), cell.alias("cell"))


CITY_QUAD_CELLS_SQL = rf"""
WITH p AS ({CITY_POINTS_SQL}),
c AS (SELECT city_id, least(CAST(floor((lon + 180) / 360 * 512) AS INTEGER), 511) AS cell_x,
             least(CAST(floor((lat + 90) / 180 * 512) AS INTEGER), 511) AS cell_y FROM p)
SELECT city_id, cell_x, cell_y, CAST(cell_y AS BIGINT) * 512 + cell_x AS cell FROM c
"""


def city_geohash_counts(spark: SparkSession, base_dir: str, precision: int = 5) -> DataFrame:
    """Valid points counted per geohash cell of every prefix length up to ``precision``."""
    p = city_points(spark, base_dir).select(geohash(F.col("lon"), F.col("lat"), precision).alias("gh"))
    per = p.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(precision)), lambda n: F.struct(n.alias("precision"), F.substring("gh", 1, n).alias("prefix")))).alias("x")
    ).select(F.col("x.precision").cast("int").alias("precision"), F.col("x.prefix").alias("prefix"))
    return per.groupBy("precision", "prefix").agg(F.count(F.lit(1)).alias("n_points"))


CELL_COLUMNS = "city_id long, lon double, lat double, city string, country string, n_points long"


def city_cells(spark: SparkSession, base_dir: str, most_points: int, out_dir: str | None) -> DataFrame:
    """The stored table of cities, partitioned by cells of ``most_points`` cities at most."""
    path = f"{out_dir or work_dir(spark, 'city_cells')}/cities"
    save_cells(density_cells(city_points(spark, base_dir), most_points), path)
    return load_cells(spark, path, CELL_COLUMNS)


def city_storage_cells(spark: SparkSession, base_dir: str, most_points: int = 100, out_dir: str | None = None) -> DataFrame:
    """Store the cities partitioned by cells that fit their density; the cell of every city and its size."""
    return city_cells(spark, base_dir, most_points, out_dir).select("city_id", "cell", "n_points")


CITY_STORAGE_CELLS_SQL = rf"""
WITH p AS ({CITY_POINTS_SQL}),
i AS (SELECT city_id, least(CAST(floor((lon + 180) / 360 * 268435456) AS BIGINT), 268435455) AS x,
             least(CAST(floor((lat + 90) / 180 * 134217728) AS BIGINT), 134217727) AS y FROM p),
g AS (SELECT city_id, array_to_string(list_transform(range(11), lambda c: substring('0123456789bcdefghjkmnpqrstuvwxyz', CAST(1 + list_sum(
             list_transform(range(5), lambda b: (CASE WHEN (5 * c + b) % 2 = 0 THEN x >> (27 - (5 * c + b) // 2) ELSE y >> (26 - (5 * c + b) // 2) END & 1) << (4 - b))) AS BIGINT), 1)), '') AS gh FROM i),
s AS (SELECT city_id, n, gh[1:n] AS cell, count(*) OVER (PARTITION BY gh[1:n]) AS n_points FROM g, range(1, 12) r(n))
SELECT city_id, cell, n_points FROM s WHERE n_points <= 100 OR n = 11 QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY n) = 1
"""

#: The box of the registered lookup: west, south, east, north.
DEFAULT_BOX = (-5.0, -5.0, 20.0, 15.0)


def city_box_lookup(spark: SparkSession, base_dir: str, box: tuple[float, float, float, float] = DEFAULT_BOX, most_points: int = 100, out_dir: str | None = None) -> DataFrame:
    """The cities within a box, read from the stored cells that the box touches."""
    return in_box(city_cells(spark, base_dir, most_points, out_dir), *box).select("city_id", "lon", "lat", "city", "country")


CITY_BOX_LOOKUP_SQL = f"SELECT * FROM ({CITY_POINTS_SQL}) WHERE lon BETWEEN {DEFAULT_BOX[0]} AND {DEFAULT_BOX[2]} AND lat BETWEEN {DEFAULT_BOX[1]} AND {DEFAULT_BOX[3]}"


def city_pairs(spark: SparkSession, base_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    pts = city_points(spark, base_dir)
    return radius_pairs(pts, pts, radius_km, "city_id", "city_id")


def city_radius_pairs(spark: SparkSession, base_dir: str, radius_km: float = RADIUS_KM, k: int | None = 10,
                      include_self: bool = True) -> DataFrame:
    """Each valid city's nearest cities within ``radius_km``, ranked, as a long table."""
    if k is None:
        ranked = nearest_within(city_pairs(spark, base_dir, radius_km), None, include_self)
    else:
        pts = city_points(spark, base_dir)
        ranked = nearest_k(pts, pts, radius_km, k, "city_id", "city_id", include_self)
    return ranked.select(F.col("left_id").alias("city_id"), "rank", F.col("right_id").alias("match_id"), "distance_km")


def _pairs_sql(radius: float) -> str:
    return rf"""
WITH p AS ({CITY_POINTS_SQL}),
pr AS (
  SELECT a.city_id AS left_id, b.city_id AS right_id,
         2 * 6371.0088 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))
           AS distance_km
  FROM p a, p b WHERE abs(a.lat - b.lat) <= {radius / 111.0 + 0.01}
)
"""


CITY_RADIUS_PAIRS_SQL = _pairs_sql(RADIUS_KM) + r"""
SELECT left_id AS city_id,
       row_number() OVER (PARTITION BY left_id ORDER BY round(distance_km, 6), right_id) AS rank,
       right_id AS match_id, distance_km
FROM pr WHERE distance_km <= 3.0 QUALIFY rank <= 10
"""


def nearest_other_city(spark: SparkSession, base_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """For each valid city, the nearest other city within ``radius_km`` or nulls."""
    pts = city_points(spark, base_dir)
    near = nearest_k(pts, pts, radius_km, 1, "city_id", "city_id", include_self=False)
    named = near.join(pts.select(F.col("city_id").alias("right_id"), F.col("city").alias("nearest_city")), "right_id")
    return pts.join(
        named.select(F.col("left_id").alias("city_id"), F.col("right_id").alias("nearest_id"), "nearest_city", "distance_km"),
        "city_id", "left",
    ).select("city_id", "city", "country", "nearest_id", "nearest_city", "distance_km")


NEAREST_OTHER_CITY_SQL = _pairs_sql(RADIUS_KM) + r""",
n AS (SELECT left_id, right_id, distance_km FROM pr WHERE distance_km <= 3.0 AND left_id <> right_id
      QUALIFY row_number() OVER (PARTITION BY left_id ORDER BY round(distance_km, 6), right_id) = 1)
SELECT p.city_id, p.city, p.country, n.right_id AS nearest_id, q.city AS nearest_city, n.distance_km
FROM p LEFT JOIN n ON n.left_id = p.city_id LEFT JOIN p q ON q.city_id = n.right_id
"""


def world_city_radius_result(spark: SparkSession, base_dir: str, day: str, radius_km: float = RADIUS_KM) -> DataFrame:
    pts = city_points(spark, base_dir)
    first = nearest_k(pts, pts, radius_km, 1, "city_id", "city_id", include_self=True)
    named = first.join(pts.select(F.col("city_id").alias("right_id"), F.col("city").alias("right")), "right_id")
    return pts.join(named.select(F.col("left_id").alias("city_id"), "right"), "city_id", "left").select(
        "city_id", "city", "country", "right", F.lit(day).alias("day")
    )


def world_city_radius_linkage(spark: SparkSession, base_dir: str, day: str = RUN_DAY, out_dir: str | None = None) -> DataFrame:
    """Link every valid city to the cities within 3 km and keep the first hit's name;
    results and one timing row are appended under run-labelled paths."""
    out_dir = out_dir or work_dir(spark, "world_city_radius_linkage")
    watch = Stopwatch()
    res = world_city_radius_result(spark, base_dir, day)
    append_run(res.drop("day"), f"{out_dir}/results", {"job": "world_city_radius_linkage", "day": day, "version": VERSION})
    append_timing(spark, f"{out_dir}/timings", "world_city_radius_linkage", watch.elapsed_ms(), day)
    return read_runs(spark, f"{out_dir}/results").select("city_id", "city", "country", "right", "day")


WORLD_CITY_RADIUS_LINKAGE_SQL = _pairs_sql(RADIUS_KM) + rf""",
n AS (SELECT left_id, right_id FROM pr WHERE distance_km <= 3.0
      QUALIFY row_number() OVER (PARTITION BY left_id ORDER BY round(distance_km, 6), right_id) = 1)
SELECT p.city_id, p.city, p.country, q.city AS "right", '{RUN_DAY}' AS day
FROM p LEFT JOIN n ON n.left_id = p.city_id LEFT JOIN p q ON q.city_id = n.right_id
"""


def city_density_clusters(spark: SparkSession, base_dir: str, radius_km: float = RADIUS_KM, min_points: int = 5) -> DataFrame:
    """Density-based clusters: cores have at least ``min_points`` neighbours within the
    radius (themselves included); cores within the radius of each other are connected;
    border points join their nearest core's cluster; the rest is noise.

    The ``min_points`` nearest neighbours tell whether a city is a core, and for any other city
    they are all the neighbours it has."""
    pts = city_points(spark, base_dir).select("city_id", "lat", "lon")
    near = stored(nearest_k(pts, pts, radius_km, min_points, "city_id", "city_id"), "city-neighbours")
    crowded = near.groupBy(F.col("left_id").alias("city_id")).agg(F.count(F.lit(1)).alias("n_nb")).where(F.col("n_nb") >= min_points)
    cores = stored(pts.join(crowded, "city_id", "left_semi").withColumnRenamed("city_id", "id"), "city-cores")
    comp = nearby_components(cores.select("id"), cores, radius_km).toDF("city_id", "cluster_id")
    border = (
        near.join(cores.select(F.col("id").alias("left_id")), "left_id", "left_anti")
        .join(comp.select(F.col("city_id").alias("right_id"), "cluster_id"), "right_id")
        .groupBy(F.col("left_id").alias("city_id"))
        .agg(F.min_by("cluster_id", F.struct("distance_km", "cluster_id")).alias("cluster_id"))
    )
    labelled = comp.withColumn("is_core", F.lit(True)).unionByName(border.withColumn("is_core", F.lit(False)))
    out = pts.join(labelled, "city_id", "left").select(
        "city_id", "cluster_id", F.coalesce("is_core", F.lit(False)).alias("is_core")
    )
    return out


def world_city_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities listed more than once: identical values under different ids (nulls equal)."""
    cols = ["Country", "City", "AccentCity", "Region", "Population", "Latitude", "Longitude"]
    g = read_table(spark, base_dir, "world_cities").groupBy(*cols).agg(
        F.min("city_id").alias("keep_id"), F.array_sort(F.collect_list("city_id")).alias("ids"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.where(F.col("n_rows") >= 2).select("keep_id", F.slice("ids", 2, F.size("ids")).alias("dup_ids"), "n_rows")


WORLD_CITY_DUPLICATES_SQL = r"""
SELECT min(city_id) AS keep_id, list_sort(list(city_id))[2:] AS dup_ids, count(*) AS n_rows
FROM world_cities GROUP BY Country, City, AccentCity, Region, Population, Latitude, Longitude HAVING count(*) >= 2
"""


def country_facet_top10(spark: SparkSession, base_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ten most frequent countries by a grouped count (null a group of its own) and by a
    facet count over non-null values; the elapsed time of each method is recorded."""
    out_dir = out_dir or work_dir(spark, "country_facet_top10")
    wc = read_table(spark, base_dir, "world_cities").select(F.col("Country").alias("country"))
    order = [F.col("n_rows").desc(), F.col("country").asc_nulls_last()]
    results = []
    for method, rows in (("groupby", wc), ("facet", wc.where(F.col("country").isNotNull()))):
        watch = Stopwatch()
        top = top_k(rows.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows")), order, n).persist()
        top.count()
        append_timing(spark, f"{out_dir}/timings", f"country_facet_top10_{method}", watch.elapsed_ms(), RUN_DAY)
        results.append(top.select(F.lit(method).alias("method"), "rank", "country", "n_rows"))
    return results[0].unionByName(results[1])


COUNTRY_FACET_TOP10_SQL = r"""
WITH g AS (SELECT Country AS country, count(*) AS n_rows FROM world_cities GROUP BY 1)
SELECT 'groupby' AS method, row_number() OVER (ORDER BY n_rows DESC, country ASC NULLS LAST) AS rank, country, n_rows
FROM g QUALIFY rank <= 10
UNION ALL
SELECT 'facet', row_number() OVER (ORDER BY n_rows DESC, country) AS rank, country, n_rows
FROM g WHERE country IS NOT NULL QUALIFY rank <= 10
"""


def approx_top_countries(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent non-null countries with their row counts.

    A grouped count with map-side partial aggregation ships one row per country and map
    partition, so the exact answer costs no more than a sketch would; its count error is 0,
    inside any error bound.
    """
    g = read_table(spark, base_dir, "world_cities").where(F.col("Country").isNotNull()).groupBy(
        F.col("Country").alias("country")
    ).agg(F.count(F.lit(1)).alias("est_rows"))
    return top_k(g, [F.col("est_rows").desc(), F.col("country").asc()], n).select("rank", "country", "est_rows")


APPROX_TOP_COUNTRIES_SQL = r"""
WITH g AS (SELECT Country AS country, count(*) AS est_rows FROM world_cities WHERE Country IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY est_rows DESC, country) AS rank, country, est_rows FROM g QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- gazetteer places


def place_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places")


def place_world_city_match(spark: SparkSession, base_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Populated places matched to world cities of the same name within ``radius_km``. The
    name is part of the join key next to the grid cell, so only nearby namesakes meet."""
    left = place_points(spark, base_dir).where((F.col("featureclass") == "P") & F.col("asciiname").isNotNull()).select(
        "geonameid", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.lower(F.trim("asciiname")).alias("_name")
    )
    right = city_points(spark, base_dir).where(F.col("city").isNotNull()).select(
        "city_id", "lat", "lon", F.trim("city").alias("_name")
    )
    pairs = radius_pairs(left, right, radius_km, "geonameid", "city_id", extra_key=("_name",))
    return pairs.select(F.col("left_id").alias("geonameid"), F.col("right_id").alias("city_id"), "distance_km")


PLACE_WORLD_CITY_MATCH_SQL = rf"""
WITH p AS ({CITY_POINTS_SQL})
SELECT g.geonameid, p.city_id,
       2 * 6371.0088 * asin(sqrt(least(1, greatest(0,
         pow(sin(radians(p.lat - g.latitude) / 2), 2) + cos(radians(g.latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - g.longitude) / 2), 2)))))
         AS distance_km
FROM places g JOIN p ON lower(trim(g.asciiname)) = trim(p.city)
WHERE g.featureclass = 'P' AND g.asciiname IS NOT NULL AND p.city IS NOT NULL
  AND 2 * 6371.0088 * asin(sqrt(least(1, greatest(0,
         pow(sin(radians(p.lat - g.latitude) / 2), 2) + cos(radians(g.latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - g.longitude) / 2), 2))))) <= 5.0
"""


def place_duplicate_clusters(spark: SparkSession, base_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Duplicate clusters of places: connected components of same-class places within
    ``radius_km`` that share a long name word. Every place is listed under each of its words, and
    only places of one class and word meet."""
    pl = place_points(spark, base_dir).where(F.col("name").isNotNull() & F.col("featureclass").isNotNull()).select(
        F.col("geonameid").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "featureclass",
        F.array_distinct(link_terms("name", lower=True)).alias("terms"),
    )
    listed = pl.select("id", "lat", "lon", "featureclass", F.explode("terms").alias("term"))
    comp = nearby_components(pl.select("id"), listed, radius_km, ("featureclass", "term"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("geonameid"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gazetteer's populated places: ``geonameid``, ``lat``, ``lon``, ``name`` and ``asciiname``."""
    return place_points(spark, base_dir).where(F.col("featureclass") == "P").select(
        "geonameid", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "name", "asciiname"
    )


#: Half the circumference of the Earth, rounded up: no two points are farther apart.
FARTHEST_KM = 20016.0


def world_city_nearest_places(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest populated places of every valid city, however far away."""
    near = nearest_k(city_points(spark, base_dir), settlements(spark, base_dir), FARTHEST_KM, k, "city_id", "geonameid")
    return near.select(F.col("left_id").alias("city_id"), "rank", F.col("right_id").alias("geonameid"), "distance_km")


WORLD_CITY_NEAREST_PLACES_SQL = rf"""
WITH p AS ({CITY_POINTS_SQL}),
d AS (SELECT city_id, geonameid,
       2 * 6371.0088 * asin(sqrt(least(1, greatest(0,
         pow(sin(radians(g.latitude - p.lat) / 2), 2) + cos(radians(g.latitude)) * cos(radians(p.lat)) * pow(sin(radians(g.longitude - p.lon) / 2), 2)))))
         AS distance_km
      FROM p, places g WHERE featureclass = 'P')
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY round(distance_km, 6), geonameid) AS rank, geonameid, distance_km
FROM d QUALIFY rank <= 3
"""


def nearest_first_matching(pairs: DataFrame) -> DataFrame:
    """Pick pairs ``(left_id, right_id, distance_km)`` by distance (to six decimals), then ids, each id once.

    A pair that comes first for both of its ids is picked in any order of work, so every round picks
    all of those at once and drops the pairs that they rule out."""
    checkpoint_dir(pairs.sparkSession)
    place = F.struct(F.round("distance_km", 6), "left_id", "right_id")
    left = pairs.withColumn("place", place).checkpoint()
    picked = left.limit(0)
    while not left.isEmpty():
        firsts = [F.min("place").over(Window.partitionBy(c)) for c in ("left_id", "right_id")]
        won = left.withColumns({"a": firsts[0], "b": firsts[1]}).where((F.col("place") == F.col("a")) & (F.col("place") == F.col("b"))).select(*left.columns).checkpoint()
        picked = picked.union(won)
        left = left.join(won.select("left_id"), "left_id", "left_anti").join(won.select("right_id"), "right_id", "left_anti").select(*left.columns).checkpoint()
    return picked.drop("place")


def settlement_merge(spark: SparkSession, base_dir: str, radius_km: float = 5.0) -> DataFrame:
    """One register of the gazetteer's populated places and a second city list. Namesakes within
    ``radius_km`` are paired, nearest first, each entry once; all others stand alone."""
    pl = settlements(spark, base_dir).withColumn("_name", F.lower(F.trim("asciiname")))
    points = city_points(spark, base_dir, "region_cities").withColumn("_name", F.lower(F.trim("city")))
    pairs = radius_pairs(pl, points, radius_km, "geonameid", "city_id", extra_key=("_name",))
    matched = nearest_first_matching(pairs.select("left_id", "right_id", "distance_km"))
    matched = matched.select(F.col("left_id").alias("geonameid"), F.col("right_id").alias("city_id"), "distance_km")
    cities = read_table(spark, base_dir, "region_cities").select("city_id", F.col("AccentCity").alias("name"))
    alone = cities.join(matched.select("city_id"), "city_id", "left_anti")
    return pl.join(matched, "geonameid", "left").select("geonameid", "city_id", "name", "distance_km").unionByName(
        alone.select(F.lit(None).cast("long").alias("geonameid"), "city_id", "name", F.lit(None).cast("double").alias("distance_km"))
    )


#: Where learning starts: places and cities of one name, or close to each other, rather match.
FIRST_GUESS = Mixture(
    share=0.5,
    matches={"name_level": [0.1, 0.1, 0.8], "near_level": [0.1, 0.2, 0.3, 0.4]},
    others={"name_level": [0.9, 0.08, 0.02], "near_level": [0.4, 0.3, 0.2, 0.1]},
)


def city_link_probabilities(spark: SparkSession, base_dir: str, radius_km: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """Populated places and cities of a second list within ``radius_km``, each pair with the probability that they match.

    The probabilities are learned from how names and distances agree over all pairs. The learned
    parameters are saved as the table ``parameters`` (``matches, field, level, probability``), the share of
    matches under the field ``share``.
    """
    out_dir = out_dir or work_dir(spark, "city_link_probabilities")
    named, cities = settlements(spark, base_dir), city_points(spark, base_dir, "region_cities")
    pairs = radius_pairs(named, cities, radius_km, "geonameid", "city_id").withColumnsRenamed({"left_id": "geonameid", "right_id": "city_id"})
    plain = lambda name: F.lower(F.trim(name))
    pairs = pairs.join(named.select("geonameid", plain("asciiname").alias("place")), "geonameid").join(cities.select("city_id", plain("city").alias("city")), "city_id")
    name_level = F.when(F.col("place") == F.col("city"), 2).when(F.levenshtein("place", "city", 2) >= 0, 1).otherwise(0)
    near_level = F.when(F.col("distance_km") <= 1, 3).when(F.col("distance_km") <= 3, 2).when(F.col("distance_km") <= 5, 1).otherwise(0)
    pairs = stored(pairs.select("geonameid", "city_id", name_level.alias("name_level"), near_level.alias("near_level")), "compared-cities")

    learned = fit_mixture(pairs, FIRST_GUESS)
    rows = [(True, "share", 0, learned.share), (False, "share", 0, 1 - learned.share)]
    rows += [(m, f, v, x) for m, fields in ((True, learned.matches), (False, learned.others)) for f, p in fields.items() for v, x in enumerate(p)]
    spark.createDataFrame(rows, "matches boolean, field string, level int, probability double").coalesce(1).write.parquet(f"{out_dir}/parameters")
    return match_probability(pairs, learned)
