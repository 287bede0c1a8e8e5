"""OR retrieval against scores summed in plain Python, for short and long queries and many equal documents."""

import random

from searchlink.operators.retrieval import best_per_term_set, candidates_by_bound, match_weighted


def made_up_postings(rng, n_docs, n_terms):
    """Documents of random words, made up for the test; every third one repeats the same two words."""
    rows = {}
    for doc in range(n_docs):
        held = {0, 1} if doc % 3 == 0 else set(rng.sample(range(n_terms), rng.randint(1, 6)))
        for t in held:
            rows[doc, f"t{t:02}"] = 1.0 if doc % 3 == 0 else rng.choice([0.5, 1.0, 1.5])
    return rows


def weighted(spark, rows):
    df = {}
    for _, t in rows:
        df[t] = df.get(t, 0) + 1
    return spark.createDataFrame([("", d, t, df[t], w) for (d, t), w in rows.items()], "_blk string, doc long, term string, df long, w double"), df


def test_or_hits_match_brute_force(spark):
    rng = random.Random(5)
    rows = made_up_postings(rng, 300, 15)
    asked = {q: {f"t{t:02}" for t in rng.sample(range(16), rng.choice([1, 2, 3, 5, 11]))} for q in range(40)}
    queries = spark.createDataFrame([("", q, t) for q, ts in asked.items() for t in ts], "_blk string, qkey long, term string")
    got = {(r.qkey, r.rank): (r.doc, round(r.score, 6)) for r in match_weighted(weighted(spark, rows)[0], queries, 4).collect()}
    want = {}
    for q, terms in asked.items():
        scores = {}
        for (doc, t), w in rows.items():
            if t in terms:
                scores[doc] = scores.get(doc, 0) + w
        for rank, (doc, s) in enumerate(sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:4], 1):
            want[q, rank] = doc, round(s, 6)
    assert got == want


def test_a_frequent_pair_sends_few_documents_to_each_query(spark):
    rows = made_up_postings(random.Random(1), 900, 12)
    postings, df = weighted(spark, rows)
    asked = spark.createDataFrame([("", q, t, df[t]) for q in range(50) for t in ("t00", "t01")], "_blk string, qkey long, term string, df long")
    assert best_per_term_set(postings, asked, 3).count() == 50 * 3


def test_frequent_terms_introduce_no_documents_to_long_queries(spark):
    """Every document holds the twelve frequent terms, which weigh little; a few also hold rare ones."""
    rows = {(doc, f"t{t:02}"): 0.1 for doc in range(2000) for t in range(12)} | {(doc, f"r{doc % 20}"): 5.0 for doc in range(200)}
    postings, df = weighted(spark, rows)
    asked = {q: [f"t{t:02}" for t in range(12)] + [f"r{q}"] for q in range(20)}
    queries = spark.createDataFrame([("", q, t, df[t]) for q, ts in asked.items() for t in ts], "_blk string, qkey long, term string, df long")
    assert candidates_by_bound(postings, queries, 3).count() == 20 * 10
    got = {(r.qkey, r.rank): r.doc for r in match_weighted(postings, queries.drop("df"), 3).collect()}
    assert got == {(q, rank): q + 20 * (rank - 1) for q in range(20) for rank in (1, 2, 3)}


def test_only_the_documents_are_shuffled_with_broadcast_queries(spark):
    """Without automatic broadcasts, the one sort-merge join left is between two sides of documents."""
    postings, _ = weighted(spark, made_up_postings(random.Random(2), 60, 8))
    asked = {0: ["t00", "t01"], 1: ["t02"], 2: ["t03", "absent"]}
    queries = spark.createDataFrame([("", q, t) for q, ts in asked.items() for t in ts], "_blk string, qkey long, term string")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        sent = match_weighted(postings, queries, 3, "all", broadcast_queries=True)
        plan = sent._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") >= 6
        rows = sorted(sent.collect())
        assert rows == sorted(match_weighted(postings, queries, 3, "all").collect())
        assert {r.qkey for r in rows} == {0, 1}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_term_set_meets_a_document_in_a_single_row(spark):
    postings, df = weighted(spark, {(1, "a"): 1.0, (1, "b"): 0.5, (1, "c"): 2.0, (2, "a"): 1.0, (2, "b"): 1.0, (3, "c"): 3.0})
    queries = spark.createDataFrame([("", 7, t, df[t]) for t in "abc"], "_blk string, qkey long, term string, df long")
    found = best_per_term_set(postings, queries, 1)
    assert "explode(slice(" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.qkey, r.doc) for r in found.collect()} == {(7, 1), (7, 2)}
