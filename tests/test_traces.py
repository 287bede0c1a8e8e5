"""Mentions of titles, sources of republished pages, refound titles and learned match probabilities."""

import math
from collections import Counter
from random import Random

import pytest

from searchlink.operators.containment import best_sources
from searchlink.operators.mentions import find_mentions
from searchlink.operators.refinding import refind
from searchlink.plans import cities, titles, traces

from .oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (titles.title_refinding, titles.TITLE_REFINDING_SQL),
    (traces.page_title_mentions, traces.PAGE_TITLE_MENTIONS_SQL),
    (traces.mirror_page_sources, traces.MIRROR_PAGE_SOURCES_SQL),
])
def test_rows_match_sql(spark, sf0001, odd_dir, job, sql):
    for folder in (sf0001, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_only_runs_within_longer_mentions_are_left_out(spark):
    bodies = spark.createDataFrame([(1, "the old lake velmira bridge road".split()), (2, ["lake"]), (3, []), (4, "lake velmira lake velmira".split())], "doc long, tokens array<string>")
    phrases = spark.createDataFrame([("lake velmira",), ("old lake velmira",), ("velmira bridge road",), ("bridge road west",)], "phrase string")
    found = {(r.doc, r.phrase, r.start) for r in find_mentions(bodies, phrases).collect()}
    assert found == {(1, "old lake velmira", 1), (1, "velmira bridge road", 3), (4, "lake velmira", 0), (4, "lake velmira", 2)}


def test_best_sources_among_texts_that_share_stock_phrases(spark):
    rng = Random(5)
    stock = list(range(12))
    sources = {i: {*rng.sample(range(100, 900), rng.randrange(0, 60)), *(stock if i % 3 else [])} for i in range(60)}
    texts = {i: {*rng.sample(sorted(sources[i]), len(sources[i]) // 2), *rng.sample(range(100, 1500), rng.randrange(0, 90)), *(stock if i % 2 else [])} for i in range(60)}
    texts |= {100: set(), 101: set(stock), 102: set(stock) | {5000}, 103: {6000, 6001}}
    table = lambda sets, name: spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], f"{name} long, hashes array<long>")
    want = {}
    for i, text in texts.items():
        shared, source = max(((len(text & s), -j) for j, s in sources.items()))
        if text and 5 * shared >= len(text):
            want[i] = -source, shared
    assert len(want) > 20
    assert {r.doc: (r.source, r.shared) for r in best_sources(table(texts, "doc"), table(sources, "source")).collect()} == want


def test_equal_documents_take_turns_in_a_large_group(spark):
    docs = [(i, ["lake"]) for i in range(500)] + [(900, ["lake", "lake"]), (901, ["mill", "lake"]), (902, []), (903, None)]
    found = {r.doc: (r.n_hits, r.rank) for r in refind(spark.createDataFrame(docs, "doc long, terms array<string>")).collect()}
    ranks = sorted(found[i][1] for i in [*range(500), 900])
    assert ranks == [*range(1, 501), found[900][1]] or ranks == [*range(1, 502)]
    assert [found[i][1] for i in range(500)] == sorted(found[i][1] for i in range(500))
    assert found[0][0] == 502 and found[901] == (1, 1) and len(found) == 502


def test_match_probabilities_against_rounds_over_single_pairs(spark, sf001, tmp_path):
    got = cities.city_link_probabilities(spark, sf001, out_dir=str(tmp_path))
    places = [(r.geonameid, r.lat, r.lon, r.asciiname) for r in cities.settlements(spark, sf001).collect()]
    points = [(r.city_id, r.lat, r.lon, r.city) for r in cities.city_points(spark, sf001, "region_cities").collect()]

    def km(a, b):
        (_, la, lo, _), (_, lb, lp, _) = a, b
        h = math.sin(math.radians(lb - la) / 2) ** 2 + math.cos(math.radians(la)) * math.cos(math.radians(lb)) * math.sin(math.radians(lp - lo) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))

    near = {(a[0], b[0]): km(a, b) for a in places for b in points if abs(a[1] - b[1]) < 0.1 and km(a, b) <= 10}
    rows = {(r.geonameid, r.city_id): r for r in got.collect()}
    assert near and rows.keys() == near.keys()
    names, towns = {p[0]: p[3] for p in places}, {p[0]: p[3] for p in points}
    for (place, city), r in rows.items():
        assert r.near_level == sum(near[place, city] <= limit for limit in (1, 3, 5))
        a, b = names[place], towns[city]
        assert (r.name_level == 2) == (a is not None and b is not None and a.strip(" ").lower() == b.strip(" ").lower())

    share, m, u = 0.5, ([0.1, 0.1, 0.8], [0.1, 0.2, 0.3, 0.4]), ([0.9, 0.08, 0.02], [0.4, 0.3, 0.2, 0.1])
    levels = [(r.name_level, r.near_level) for r in rows.values()]
    chance = lambda x: share * m[0][x[0]] * m[1][x[1]] / (share * m[0][x[0]] * m[1][x[1]] + (1 - share) * u[0][x[0]] * u[1][x[1]])
    for _ in range(20):
        p = [chance(x) for x in levels]
        part = lambda weights, i, n: [sum(w for w, x in zip(weights, levels, strict=True) if x[i] == v) / sum(weights) for v in range(n)]
        rest = [1 - x for x in p]
        share, m, u = sum(p) / len(p), (part(p, 0, 3), part(p, 1, 4)), (part(rest, 0, 3), part(rest, 1, 4))
    for r in rows.values():
        assert r.p_match == pytest.approx(chance((r.name_level, r.near_level)), abs=1e-9)
    saved = spark.read.parquet(f"{tmp_path}/parameters")
    assert saved.where("matches AND field = 'share'").first().probability == pytest.approx(share, abs=1e-9)
    assert Counter(r.field for r in saved.collect()) == {"share": 2, "name_level": 6, "near_level": 8}
