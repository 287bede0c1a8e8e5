"""Facet counts against counting every hit in plain Python, for short and long searches and records."""

import random
from collections import Counter

from searchlink.operators import facets
from searchlink.operators.facets import facet_counts


def test_counts_equal_all_hits(spark):
    rng = random.Random(8)
    pick = lambda most: [f"w{rng.randrange(12)}" for _ in range(rng.randrange(most))]
    searches = {q: pick(9) for q in range(60)}
    records = [(pick(9) if rng.random() < 0.1 else pick(4), rng.choice(["x", "y", "z", None]), rng.choice(["1", None])) for _ in range(500)]
    want = set()
    for q, words in searches.items():
        hits = [r for r in records if set(words) & set(r[0])]
        for field, at in (("a", 1), ("b", 2)):
            counts = Counter(r[at] for r in hits if r[at] is not None)
            for rank, (value, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:2], 1):
                want.add((q, field, rank, value, n, len(hits)))
    asked = spark.createDataFrame(list(searches.items()), "qkey long, words array<string>")
    held = spark.createDataFrame(records, "words array<string>, a string, b string")
    for most in (6, 2):
        got = [tuple(r) for r in facet_counts(asked, held, ["a", "b"], 2, most_set_words=most).collect()]
        assert len(got) == len(want) and set(got) == want


def test_more_searches_are_counted_by_more_tasks(spark, monkeypatch):
    """Counts are small when shuffled; merged into few tasks they would fill the memory."""
    monkeypatch.setattr(facets, "TASK_SEARCHES", 2)
    kept, stored = {}, facets.stored
    monkeypatch.setattr(facets, "stored", lambda df, job: kept.setdefault(job, df) and stored(df, job))
    asked = spark.createDataFrame([(q, ["lake", f"w{q}"]) for q in range(60)], "qkey long, words array<string>")
    held = spark.createDataFrame([(["lake", f"w{i}"], "x") for i in range(60)], "words array<string>, a string")
    assert facet_counts(asked, held, ["a"], 2).count() == 60
    assert kept["facet-counts"].rdd.getNumPartitions() == 30
