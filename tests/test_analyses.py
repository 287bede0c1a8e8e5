"""Searches over other analyses of the text (stems, whole values, fragments, fields), scoring settings
and snippets, against SQL that compares every document or against plain Python."""

import re
from itertools import combinations

import pytest

from searchlink.functions.text import ENGLISH_STOP_WORDS, flatten_paragraphs
from searchlink.plans import linkage, pages, titles
from searchlink.sources.tables import read_table

from .oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (linkage.visa_fielded_search, linkage.VISA_FIELDED_SEARCH_SQL),
    (titles.title_search_samples, titles.TITLE_SEARCH_SAMPLES_SQL),
    (pages.page_ranking_settings, pages.PAGE_RANKING_SETTINGS_SQL),
])
def test_hits_match_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


def test_snippets_show_the_earliest_best_run(spark, sf0001):
    body = {r.revision_id: r.body for r in pages.page_documents(spark, sf0001).collect()}
    rows = pages.page_search_snippets(spark, sf0001).collect()
    assert rows
    for r in rows:
        cleaned = re.sub(r"[^a-zA-Z0-9\s]", "", r.query_text.replace("_", " "), flags=re.ASCII)
        words = set(re.findall("[a-z0-9]+", cleaned.lower())) - set(ENGLISH_STOP_WORDS)
        tokens = list(re.finditer("[A-Za-z0-9]+", body[r.revision_id]))
        best = (0, 0, 0, 0)
        for i in range(max(1, len(tokens) - 19)):
            run = tokens[i:i + 20]
            n = len({t.group().lower() for t in run} & words)
            best = max(best, (n, -i, run[0].start(), run[-1].end()))
        assert (r.n_words, r.start_offset, r.end_offset) == (best[0], best[2], best[3])
        assert r.snippet == body[r.revision_id][r.start_offset:r.end_offset] and r.n_words >= 1


def test_mirrored_copies_against_brute_force(spark, sf0001):
    latest = {}
    for table in ("articles", "mirror_articles"):
        source = read_table(spark, sf0001, table)
        for r in source.select("page_id", "revised_at", "revision_id", flatten_paragraphs("paragraphs").alias("body")).collect():
            latest[r.page_id] = max(latest.get(r.page_id, (r.revised_at, r.revision_id, r.body)), (r.revised_at, r.revision_id, r.body), key=lambda x: x[:2])
    sets = {}
    for page, (_, _, body) in latest.items():
        tokens = re.findall("[a-z0-9]+", (body or "").lower())
        if len(tokens) >= 5:
            sets[page] = {tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)}
    want = {}
    for a, b in combinations(sorted(sets), 2):
        share = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if share >= 0.8:
            want[a, b] = round(share, 6)
    got = {(r.page_a, r.page_b): round(r.jaccard, 6) for r in pages.mirrored_page_copies(spark, sf0001).collect()}
    assert want and got.items() <= want.items() and len(got) >= 0.9 * len(want)
