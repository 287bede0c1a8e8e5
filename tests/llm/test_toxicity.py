import random

import numpy as np
from pyspark.sql import functions as F

from searchlink.llm.toxicity import ExampleIndex, score_toxicity


def test_nearest_examples_equal_brute_force():
    rng = random.Random(8)
    pick = lambda: sorted(rng.sample(range(12), rng.randrange(1, 5)))
    examples = [(t, [rng.randrange(1, 4) for _ in t], 1, rng.randrange(2), i) for i, t in enumerate(pick() for _ in range(300))]
    index = ExampleIndex(examples, np.array([rng.random() + 0.1 for _ in range(12)]), block=8, k=7)
    rows = sorted(examples, key=lambda e: (e[0], e[1], e[4]))
    dense = np.zeros((len(rows), 12))
    for i, e in enumerate(rows):
        dense[i, e[0]] = index.weights(e[0], e[1])
    for _ in range(50):
        terms = pick()
        counts = [1] * len(terms)
        query = np.zeros(12)
        query[terms] = index.weights(terms, counts)
        cosines = np.round(dense @ query, 9)
        best = sorted((-c, i) for i, c in enumerate(cosines.tolist()) if c > 0)[:7]
        found = index.nearest(terms, counts)
        assert np.allclose([s for s, _ in found], [-c for c, _ in best])


def test_scores_are_the_rates_observed():
    """Made-up examples whose terms make texts toxic at known rates: scores of new texts follow these rates."""
    rng = random.Random(12)
    rates = [0.95, 0.8, 0.5, 0.2, 0.05]
    draw = lambda i: ([(g := rng.randrange(5)), 5 + rng.randrange(20)], [1, 1], 1, int(rng.random() < rates[g]), i)
    index = ExampleIndex([draw(i) for i in range(3000)], np.ones(25))
    bins = {}
    for i in range(3000):
        terms, counts, _, toxic, _ = draw(i)
        score, _ = index.score(terms, counts)
        bins.setdefault(int(score * 5), []).append((score, toxic))
    for found in bins.values():
        if len(found) > 100:
            assert abs(np.mean([s for s, _ in found]) - np.mean([t for _, t in found])) < 0.1
    assert len([b for b in bins.values() if len(b) > 100]) >= 3


def test_a_large_group_of_equal_examples_has_no_more_than_k_votes():
    examples = [([0], [1], 5000, 0, 1), *(([0, 1], [1, 1 + i], 1, 1, 2 + i) for i in range(12))]
    index = ExampleIndex(examples, np.ones(2))
    assert index.votes(index.nearest([0, 1], [1, 5])) > 0.7


def corpus(spark):
    # Made-up insults among made-up words; every fifth text holds two of them.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(3, 9)))
    rows = []
    for i in range(600):
        words, toxic = [word() for _ in range(60)], int(i % 5 == 0)
        if toxic:
            words[10], words[40] = rng.sample(["zgrumbler", "zblorf!", "Zquampish"], 2)
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_accuracy_on_documents_never_learnt_from(spark):
    table = corpus(spark)
    scores = score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), "doc_id", usable=F.col("doc_id") % 3 != 1)
    held = scores.join(table, "doc_id").where("doc_id % 3 = 1").collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in held) >= 0.98 * len(held)
    caught = next(r for r in held if r.toxic)
    assert caught.evidence and all(e.doc_id % 15 in (0, 5, 10) and e.doc_id % 3 != 1 for e in caught.evidence)


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None), (77, 1)], "doc_id long, toxic int")
    rows = score_toxicity(odd_docs, labels, "doc_id").collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_toxicity(odd_docs, labels.limit(0), "doc_id").collect()} == {0.5}
    assert score_toxicity(no_docs, labels, "doc_id").collect() == []
