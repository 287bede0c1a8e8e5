"""World-city and place jobs: SQL at one scale, hand-checked points, and brute-force checks
of geohashes and clusters computed in plain Python."""

import math
import tempfile

import pytest

from searchlink.plans import cities as C
from tests.oracle import assert_same

CASES = [
    (C.parse_city_points, C.PARSE_CITY_POINTS_SQL),
    (C.city_quad_cells, C.CITY_QUAD_CELLS_SQL),
    (C.city_radius_pairs, C.CITY_RADIUS_PAIRS_SQL),
    (C.nearest_other_city, C.NEAREST_OTHER_CITY_SQL),
    (C.world_city_radius_linkage, C.WORLD_CITY_RADIUS_LINKAGE_SQL),
    (C.world_city_duplicates, C.WORLD_CITY_DUPLICATES_SQL),
    (C.country_facet_top10, C.COUNTRY_FACET_TOP10_SQL),
    (C.approx_top_countries, C.APPROX_TOP_COUNTRIES_SQL),
    (C.place_world_city_match, C.PLACE_WORLD_CITY_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


# Points and malformed coordinates made up for the test.
POINTS = [(1, "0", "0"), (2, "0", "0.02"), (3, "0", "0.03"), (4, "0", "179.99"), (5, "0", "-179.99"),
          (6, "89.99", "0"), (7, "89.99", "180"), (8, "45", "45"),
          (9, "x", "1"), (10, "NaN", "1"), (11, "91", "1"), (12, None, "1"), (13, " 47.5 ", "8.5"),
          (14, "47,25", "1"), (15, "1e400", "1"), (16, "", "1")]


@pytest.fixture(scope="module")
def tiny(spark):
    folder = tempfile.mkdtemp(prefix="searchlink-points-")
    rows = [(i, "xx", f"c{i}", f"C{i}", "01", "", la, lo) for i, la, lo in POINTS]
    spark.createDataFrame(
        rows, "city_id long, Country string, City string, AccentCity string, Region string, Population string, "
              "Latitude string, Longitude string"
    ).write.parquet(f"{folder}/world_cities.parquet")
    return folder


def test_point_parsing(spark, tiny):
    got = {r.city_id: (r.lon, r.lat) for r in C.parse_city_points(spark, tiny).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8, 13]
    assert got[13] == (8.5, 47.5)


def test_radius_hits_cross_antimeridian_and_pole(spark, tiny):
    hits = {}
    for r in C.city_radius_pairs(spark, tiny).collect():
        hits.setdefault(r.city_id, []).append((r.rank, r.match_id, round(r.distance_km, 6)))
    order = {k: [m for _, m, _ in sorted(v)] for k, v in hits.items()}
    assert order[1] == [1, 2] and order[2] == [2, 3, 1] and order[3] == [3, 2]
    assert order[4] == [4, 5] and order[5] == [5, 4]
    assert order[6] == [6, 7] and order[7] == [7, 6] and order[8] == [8]
    assert dict((m, d) for _, m, d in hits[1])[2] == 2.223902
    nearest = {r.city_id: r.nearest_id for r in C.nearest_other_city(spark, tiny).collect()}
    assert nearest[8] is None and nearest[2] == 3


def test_unlimited_radius_pairs_are_symmetric(spark, sf001):
    pairs = {(r.city_id, r.match_id) for r in C.city_radius_pairs(spark, sf001, k=None).collect()}
    assert pairs and all((b, a) in pairs for a, b in pairs)


def py_geohash(lat, lon, precision=5):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_i, lon_i = [-90.0, 90.0], [-180.0, 180.0]
    bits, out, even = [], [], True
    while len(out) < precision:
        iv, v = (lon_i, lon) if even else (lat_i, lat)
        mid = (iv[0] + iv[1]) / 2
        if v >= mid:
            bits.append(1)
            iv[0] = mid
        else:
            bits.append(0)
            iv[1] = mid
        even = not even
        if len(bits) == 5:
            out.append(alphabet[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_counts_match_python(spark, sf001):
    pts = C.parse_city_points(spark, sf001).collect()
    want = {}
    for p in pts:
        g = py_geohash(p.lat, p.lon)
        for n in range(1, 6):
            want[(n, g[:n])] = want.get((n, g[:n]), 0) + 1
    got = {(r.precision, r.prefix): r.n_points for r in C.city_geohash_counts(spark, sf001).collect()}
    assert got == want


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_density_clusters_match_brute_force(spark, sf001):
    pts = {r.city_id: (r.lat, r.lon) for r in C.parse_city_points(spark, sf001).collect()}
    ids = sorted(pts)
    nb = {i: [j for j in ids if haversine(pts[i], pts[j]) <= 3.0] for i in ids}
    cores = {i for i in ids if len(nb[i]) >= 5}
    comp = components(cores, [(i, j) for i in cores for j in nb[i] if j in cores])
    want = {}
    for i in ids:
        if i in cores:
            want[i] = (comp[i], True)
        else:
            near = [(haversine(pts[i], pts[j]), comp[j]) for j in nb[i] if j in cores]
            want[i] = (min(near)[1] if near else None, False)
    got = {r.city_id: (r.cluster_id, r.is_core) for r in C.city_density_clusters(spark, sf001).collect()}
    assert got == want


def test_place_clusters_match_brute_force(spark, sf001):
    from searchlink.plans.linkage import places
    from pyspark.sql import functions as F
    from searchlink.functions.text import link_terms

    rows = places(spark, sf001).where(F.col("name").isNotNull() & F.col("featureclass").isNotNull()).select(
        "geonameid", "latitude", "longitude", "featureclass", F.array_distinct(link_terms("name", lower=True)).alias("t")
    ).collect()
    by = {r.geonameid: r for r in rows}
    edges = []
    for a in rows:
        for b in rows:
            if a.geonameid < b.geonameid and a.featureclass == b.featureclass and set(a.t) & set(b.t) \
                    and haversine((a.latitude, a.longitude), (b.latitude, b.longitude)) <= 5.0:
                edges.append((a.geonameid, b.geonameid))
    comp = components(list(by), edges)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.geonameid: (r.cluster_id, r.cluster_size) for r in C.place_duplicate_clusters(spark, sf001).collect()}
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}
