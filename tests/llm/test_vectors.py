import random

from searchlink.llm import vectors
from searchlink.llm.vectors import top_k

SCHEMA = "id long, vector array<double>"


def test_hits_equal_brute_force_with_ties_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(4)]) for i in range(900)] + [(5000 + i, [1.0, 2.0, 0.0, 1.0]) for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    out = top_k(table, table.where("id % 50 = 0"), k=5, shard_rows=300, block_rows=7).collect()
    found = {}
    for r in out:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q, v in rows:
        if q % 50 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(v, w, strict=True))), i) for i, w in rows if i != q)[:5]
            assert sorted(found.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert not found


def test_odd_rows_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, None), (None, [9.0]), (3, []), (4, [1.0, 1.0])], SCHEMA)
    assert [tuple(r) for r in top_k(table, table.where("id = 0")).collect()] == [(0, 1, 1, 2)]
    assert top_k(table.limit(0), table).collect() == [] == top_k(table, table.limit(0)).collect()


def test_shards_and_query_blocks_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FEW_CELLS", 2)
    monkeypatch.setattr(vectors, "MOST_SHARDS", 3)
    monkeypatch.setattr(vectors, "MOST_BLOCKS", 2)
    rows = [(i, [float(i % 7), float(-i % 11)]) for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    out = top_k(table, table.where("id % 10 = 0"), k=3, shard_rows=40, block_rows=8)
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in out.collect()}
    assert len(found) == 120
    for q, v in rows[::10]:
        scores = sorted((-int(v[0] * w[0] + v[1] * w[1]), i) for i, w in rows if i != q)[:3]
        assert [found[q, n] for n in (1, 2, 3)] == [(i, -s) for s, i in scores]
