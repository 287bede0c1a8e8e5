import random

import pytest

from searchlink.llm.mixing import copy_counts, mix_sources


def shares(sizes, weights, share, most):
    """Targets by handing out what is over, again and again."""
    left, full = share * sum(sizes), {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        unit = (left - sum(full.values())) / max(1e-9, sum(weights[i % len(weights)] for i in rest)) if rest else 0
        over = [i for i in rest if unit * weights[i % len(weights)] > most * sizes[i] + 1e-9]
        if not over:
            return [full.get(i, unit * weights[i % len(weights)]) for i in range(len(sizes))]
        full |= {i: most * sizes[i] for i in over}


@pytest.mark.parametrize("counts", [(900, 40, 40), (50, 50, 50, 50), (1, 700, 3), (1,)])
def test_sources_meet_their_targets(spark, counts):
    rng = random.Random(len(counts))
    rows = [(s * 10_000 + i, "w " * rng.randrange(1, 60), f"s{s}") for s, n in enumerate(counts) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = copy_counts(docs).collect()
    assert len(out) == len(rows) and {r.copies for r in out} <= {0, 1, 2}
    sizes = [sum(r.size for r in out if r.source == f"s{s}") for s in range(len(counts))]
    for s, target in enumerate(shares(sizes, (3, 1, 2), 1.5, 2)):
        own = [r for r in out if r.source == f"s{s}"]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[s]
        assert abs(sum(r.copies * r.size for r in own) - target) <= 60
    assert sorted(copy_counts(docs.repartition(7)).collect()) == sorted(out)


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = copy_counts(odd_docs).collect()
    assert sum(r.rows for r in rows) == odd_docs.count()
    assert {r.copies for r in rows if r["size"] == 0} == {1}
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r.rows * r.copies for r in rows)
    assert copy_counts(no_docs).collect() == [] == mix_sources(no_docs).collect()
