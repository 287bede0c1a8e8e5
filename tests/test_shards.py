"""Search by shards against scores summed in plain Python."""

import random

import pytest

from searchlink.operators import shards
from searchlink.operators.retrieval import match_weighted
from tests.test_retrieval import made_up_postings, weighted


def best(rows, terms, k):
    scores = {}
    for (doc, t), w in rows.items():
        if t in terms:
            scores[doc] = scores.get(doc, 0) + w
    return [(doc, round(s, 6)) for doc, s in sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:k]]


@pytest.mark.parametrize("postings, terms", [(4_000_000, 16_000_000), (100, 60)])
def test_hits_match_brute_force(spark, monkeypatch, postings, terms):
    monkeypatch.setattr(shards, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(shards, "BLOCK_TERMS", terms)
    rng = random.Random(8)
    rows = {key: w * (1 + int(key[1][1:]) / 7) for key, w in made_up_postings(rng, 400, 15).items()}
    asked = {q: {f"t{t:02}" for t in rng.sample(range(16), rng.choice([1, 2, 3, 5, 11]))} for q in range(60)}
    queries = spark.createDataFrame([("", q, t) for q, ts in asked.items() for t in ts], "_blk string, qkey long, term string")
    got = {}
    for r in sorted(shards.best_by_shard(weighted(spark, rows)[0], queries, 4).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.qkey, []).append((r.doc, round(r.score, 6)))
    assert got == {q: hits for q, ts in asked.items() if (hits := best(rows, ts, 4))}


def test_only_the_best_documents_leave_the_shards(spark, monkeypatch):
    """Every query shares two words with all documents; only ``k`` documents per query and shard are shuffled."""
    monkeypatch.setattr(shards, "SHARD_POSTINGS", 1000)
    rows = {(doc, t): 1.0 for doc in range(1000) for t in ("a", "b")}
    queries = spark.createDataFrame([("", q, t) for q in range(50) for t in ("a", "b", f"absent{q}")], "_blk string, qkey long, term string")
    left, top = [], shards.top_k_per_group
    monkeypatch.setattr(shards, "top_k_per_group", lambda df, *args: left.append(df) or top(df, *args))
    hits = shards.best_by_shard(weighted(spark, rows)[0], queries, 3)
    assert left[-1].count() == 50 * 3 * 2
    assert {(r.qkey, r.doc) for r in hits.collect()} == {(q, doc) for q in range(50) for doc in range(3)}


@pytest.mark.parametrize("postings", [4_000_000, 100])
def test_hits_with_all_terms_match_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(shards, "SHARD_POSTINGS", postings)
    rng = random.Random(3)
    rows = made_up_postings(rng, 400, 12)
    asked = {q: {f"t{t:02}" for t in rng.sample(range(13), rng.choice([1, 2, 2, 3]))} for q in range(60)}
    queries = spark.createDataFrame([("", q, t) for q, ts in asked.items() for t in ts], "_blk string, qkey long, term string")
    got = {}
    for r in sorted(match_weighted(weighted(spark, rows)[0], queries, 4, "all").collect(), key=lambda r: r["rank"]):
        got.setdefault(r.qkey, []).append((r.doc, round(r.score, 6)))
    whole = {q: {k: w for k, w in rows.items() if all((k[0], t) in rows for t in ts)} for q, ts in asked.items()}
    assert got == {q: hits for q, ts in asked.items() if (hits := best(whole[q], ts, 4))}


def test_documents_with_all_terms_are_not_paired_with_queries(spark):
    """All documents hold the two words of each query; no join pairs them before the best are chosen."""
    rows = {(doc, t): 1.0 for doc in range(500) for t in ("a", "b")}
    queries = spark.createDataFrame([("", q, t) for q in range(50) for t in ("a", "b")], "_blk string, qkey long, term string")
    hits = match_weighted(weighted(spark, rows)[0], queries, 3, "all")
    assert "Join" not in hits._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.qkey, r.doc) for r in hits.collect()} == {(q, doc) for q in range(50) for doc in range(3)}
