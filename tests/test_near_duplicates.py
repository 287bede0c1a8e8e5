"""Near-duplicate pages against exact Jaccard similarity computed in plain Python."""

from itertools import combinations

from pyspark.sql import functions as F

from searchlink.operators.minhash import near_duplicate_pairs
from searchlink.plans.pages import near_duplicate_pages


def test_pairs_are_exact_and_recall_is_high(spark):
    base = ["w%d" % i for i in range(40)]
    docs = [(1, base), (2, base[:39] + ["x"]), (3, list(base)), (4, ["v%d" % i for i in range(40)]),
            (5, base[:20]), (6, base[:2])]
    rows = [(d, sorted({" ".join(t[i:i + 5]) for i in range(len(t) - 4)})) for d, t in docs]
    df = spark.createDataFrame(rows, "doc long, sh array<string>")
    got = {(r.doc_a, r.doc_b): round(r.jaccard, 6) for r in near_duplicate_pairs(df).collect()}
    want = {}
    sets = {d: set(s) for d, s in rows if s}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = round(j, 6)
    assert got == want and (1, 3) in got and (1, 2) in got


def test_page_pairs_against_brute_force(spark, sf001):
    from searchlink.plans.pages import distinct_revisions
    from searchlink.functions.text import flatten_paragraphs
    import re

    revs = distinct_revisions(spark, sf001, "page_id", "revision_id", "revised_at", "paragraphs")
    cur = revs.groupBy("page_id").agg(
        F.max_by(F.struct("revision_id", "paragraphs"), F.struct("revised_at", "revision_id")).alias("c")
    ).where(F.col("c.paragraphs").isNotNull()).select("page_id", flatten_paragraphs("c.paragraphs").alias("b")).collect()
    sets = {}
    for r in cur:
        t = re.findall(r"[a-z0-9]+", r.b.lower())
        if len(t) >= 5:
            sets[r.page_id] = {" ".join(t[i:i + 5]) for i in range(len(t) - 4)}
    want = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = round(j, 6)
    got = {(r.page_a, r.page_b): round(r.jaccard, 6) for r in near_duplicate_pages(spark, sf001).collect()}
    assert all(want.get(p) == j for p, j in got.items())
    assert len(got) >= 0.9 * len(want)
