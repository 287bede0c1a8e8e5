"""Linkage and deduplication jobs: brute-force SQL at one scale, and hand-checked cases on
tiny tables written to a temporary folder."""

import tempfile

import pytest

from searchlink.plans import linkage as L
from tests.oracle import assert_same

CASES = [
    (L.place_link_terms, L.PLACE_LINK_TERMS_SQL),
    (L.visa_link_top5, L.VISA_LINK_TOP5_SQL),
    (L.visa_link_broadcast, L.VISA_LINK_BROADCAST_SQL),
    (L.visa_city_linkage, L.VISA_CITY_LINKAGE_SQL),
    (L.run_results_append, L.RUN_RESULTS_APPEND_SQL),
    (L.place_dedup_pairs, L.PLACE_DEDUP_PAIRS_SQL),
    (L.place_blocked_dedup, L.PLACE_BLOCKED_DEDUP_SQL),
    (L.employer_name_dedup, L.EMPLOYER_NAME_DEDUP_SQL),
    (L.visa_link_blocked_by_state, L.VISA_LINK_BLOCKED_BY_STATE_SQL),
    (L.search_visa_employer, L.SEARCH_VISA_EMPLOYER_SQL),
    (L.fuzzy_visa_city_linkage, L.FUZZY_VISA_CITY_LINKAGE_SQL),
    (L.visa_link_quality, L.VISA_LINK_QUALITY_SQL),
    (L.top_employer_cities, L.TOP_EMPLOYER_CITIES_SQL),
    (L.visa_field_index, L.VISA_FIELD_INDEX_SQL),
    (L.visa_city_geocode, L.VISA_CITY_GEOCODE_SQL),
    (L.facet_featureclass_for_term, L.FACET_FEATURECLASS_FOR_TERM_SQL),
    (L.visa_petitions_validated, L.VISA_PETITIONS_VALIDATED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [CASES[1], CASES[5], CASES[7], CASES[10]], ids=["top5", "pairs", "employer", "fuzzy"])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


# Places, cities and employers below are made up for the test.
PLACE_SCHEMA = ("geonameid long, name string, asciiname string, featureclass string, admin1code string, "
                "population long, latitude double, longitude double")
PLACES = [
    (1, "Salt Lake City", "Salt Lake City", "P", "QA", 10, 0.0, 0.0),
    (2, "Lake City", "Lake City", "P", "QA", 20, 0.0, 0.0),
    (3, "Lake Tahoe", "Lake Tahoe", "H", "QA", 0, 0.0, 0.0),
    (4, "Rye", "Rye", "P", "QB", 5, 0.0, 0.0),
    (5, "New York", "New York", "P", "QB", 50, 0.0, 0.0),
    (6, None, None, "P", "QB", 1, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def tiny(spark):
    folder = tempfile.mkdtemp(prefix="searchlink-tiny-")
    spark.createDataFrame(PLACES, PLACE_SCHEMA).write.parquet(f"{folder}/places.parquet")
    cities = ["Lake City", "Salt Lake City", "LAKE CITY", "New York", None, "Boston"]
    rows = [(f"C{i}", "CERTIFIED", c, "QA", "Acme Inc") for i, c in enumerate(cities)]
    spark.createDataFrame(
        rows, "lca_case_number string, lca_case_status string, lca_case_employer_city string, "
              "lca_case_employer_state string, lca_case_employer_name string"
    ).write.parquet(f"{folder}/visa_petitions.parquet")
    return folder


def test_blocked_dedup_hits(spark, tiny):
    got = {}
    for r in L.place_dedup_pairs(spark, tiny).collect():
        got.setdefault(r.geonameid, []).append((r.rank, r.match_id, r.is_fallback))
    order = {g: [m for _, m, _ in sorted(v)] for g, v in got.items()}
    assert order == {1: [1, 2], 2: [2, 1], 3: [3], 4: [1, 2, 4, 5, 6], 5: [5]}
    assert all(fb for _, _, fb in got[4]) and not any(fb for _, _, fb in got[1])


def test_blocked_dedup_names_and_self(spark, tiny):
    right = {r.geonameid: r.right for r in L.place_blocked_dedup(spark, tiny).collect()}
    assert right[4] == ["Salt Lake City", "Lake City", "Rye", "New York"]
    assert right[6] == []
    no_self = {}
    for r in L.place_dedup_pairs(spark, tiny, include_self=False).collect():
        no_self.setdefault(r.geonameid, []).append(r.match_id)
    assert 3 not in no_self and no_self[1] == [2] and no_self[4] == [1, 2, 5, 6]


def test_city_linkage_all_terms(spark, tiny):
    rows = L.visa_link_top5(spark, tiny).collect()
    by = {}
    for r in rows:
        by.setdefault(r.geonameid, []).append((r.rank, r.employer_city, r.is_fallback))
    # Lake City holds both words in three rows; the shorter text scores higher.
    assert [c for _, c, _ in sorted(by[2])] == ["LAKE CITY", "Lake City", "Salt Lake City"]
    assert [c for _, c, _ in sorted(by[1])] == ["Salt Lake City"]
    assert by[3] == [(None, None, False)]
    # Rye has no long word: the match-all fallback takes cities in order, null last.
    assert [c for _, c, _ in sorted(by[4])] == ["Boston", "LAKE CITY", "Lake City", "New York", "Salt Lake City"]
    assert all(fb for _, _, fb in by[4])
    best = {r.geonameid: r.right for r in L.visa_city_linkage(spark, tiny).collect()}
    assert best[2] == ["LAKE CITY"] and best[3] is None and best[5] == ["New York"]
