"""Request-log jobs and reports: the batch law, brute-force spelling suggestions, and the
error bounds of the approximate reports."""

import math

import pytest
from searchlink.plans import reports as R
from searchlink.plans.titles import title_index
from tests.oracle import assert_same


def test_latency_report_matches_sql(spark, sf001):
    assert_same(R.query_latency_report(spark, sf001), sf001, R.QUERY_LATENCY_REPORT_SQL)


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_latency_percentiles_within_bound(spark, sf001):
    t = R.read_table(spark, sf001, "query_timings").collect()
    groups = {}
    for r in t:
        groups.setdefault(r.searchType, []).append(r.elapsedTime)
    out = R.approx_latency_percentiles(spark, sf001).collect()
    assert len(out) == 3 * len(groups)
    for r in out:
        vals = groups[r.search_type]
        n = len(vals)
        assert r.n == n
        at_most = sum(1 for v in vals if v <= r.value_ms)
        assert math.floor((r.p - 0.01) * n) <= at_most <= math.ceil((r.p + 0.01) * n)


def test_distinct_terms_within_two_percent(spark, sf001):
    from searchlink.plans.pages import page_index

    exact = {"titles": title_index(spark, sf001).postings.select("term").distinct().count(),
             "pages": page_index(spark, sf001).postings.select("term").distinct().count()}
    for r in R.approx_distinct_terms(spark, sf001).collect():
        assert abs(r["est_terms"] - exact[r["index"]]) <= 0.02 * exact[r["index"]]


def test_document_counts(spark, sf001):
    got = {r["index"]: (r.n_rows, r.n_docs, r.n_with_terms) for r in R.index_document_counts(spark, sf001).collect()}
    from searchlink.plans.pages import page_index

    assert got["titles"][2] == title_index(spark, sf001).docs.count()
    assert got["pages"][2] == page_index(spark, sf001).docs.count()
    assert got["titles"][0] >= got["titles"][1] >= got["titles"][2]
    assert got["pages"][0] >= got["pages"][1] >= got["pages"][2]
