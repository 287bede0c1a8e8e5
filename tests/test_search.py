"""Search kinds on a seven-document corpus with hand-checked answers."""

import pytest

from searchlink.operators import search
from searchlink.operators.index import build_index
from searchlink.operators.search import (
    all_terms_search, any_term_search, fuzzy_search, match_all, phrase_search, prefix_search, term_search,
    term_batch, prefix_batch, fuzzy_batch, phrase_batch,
)

# A corpus made up for the test.
ROWS = [(1, "red fox"), (2, "red red fox jumps"), (3, "fox of red"), (4, "box"), (5, "foxglove"),
        (6, "the"), (7, None)]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string")


@pytest.fixture(scope="module")
def index(corpus):
    return build_index(corpus, "doc_id", "text")


def hits(df):
    return [(r.doc, round(r.score, 6)) for r in df.collect()]


def ids(df):
    return [r.doc for r in df.collect()]


def test_stats(index):
    st = index.stats.first()
    assert st.n_docs == 5 and st.avgdl == 2.0


def test_term_bm25(index):
    assert hits(term_search(index, "red")) == [(2, 0.578435), (1, 0.538997), (3, 0.538997)]
    assert hits(term_search(index, "fox")) == [(1, 0.538997), (3, 0.538997), (2, 0.382514)]


def test_term_tfidf(index):
    assert hits(term_search(index, "fox", model="tfidf")) == [(1, 0.993814), (3, 0.993814), (2, 0.702733)]


def test_term_no_hits(index):
    assert ids(term_search(index, "the")) == []
    assert ids(term_search(index, "red fox")) == []


def test_prefix(index):
    assert ids(prefix_search(index, "fox")) == [1, 2, 3, 5]


def test_fuzzy(index):
    assert ids(fuzzy_search(index, "fox", 1)) == [1, 3, 2, 4] or sorted(ids(fuzzy_search(index, "fox", 1))) == [1, 2, 3, 4]
    assert ids(fuzzy_search(index, "fxo", 1)) == []


def test_fuzzy_zero_equals_term(index):
    assert hits(fuzzy_search(index, "red", 0)) == hits(term_search(index, "red"))


def test_phrase(index):
    assert sorted(ids(phrase_search(index, "red fox"))) == [1, 2]
    assert ids(phrase_search(index, "red red")) == [2]
    assert ids(phrase_search(index, "fox the red")) == [3]
    assert ids(phrase_search(index, "fox red")) == []


def test_boolean(index):
    assert ids(all_terms_search(index, ["red", "jumps"])) == [2]
    assert sorted(ids(any_term_search(index, ["box", "jumps"]))) == [2, 4]


def test_match_all(corpus):
    assert ids(match_all(corpus, "doc_id", 10)) == [1, 2, 3, 4, 5, 6, 7]


def test_k_is_checked(index):
    with pytest.raises(ValueError):
        term_search(index, "red", 0)
    with pytest.raises(ValueError):
        term_search(index, "red", 101)


def test_subset_laws(index):
    phrase = set(ids(phrase_search(index, "red fox", 100)))
    conj = set(ids(all_terms_search(index, ["red", "fox"], 100)))
    disj = set(ids(any_term_search(index, ["red", "fox"], 100)))
    assert phrase <= conj <= disj
    assert set(ids(term_search(index, "fox", 100))) <= set(ids(prefix_search(index, "fox", 100)))


def test_batch_equals_single(spark, index):
    req = spark.createDataFrame([(1, "red"), (2, "fox"), (3, "FOX"), (4, "fo")], "qkey long, text string")
    tb = {(r.qkey, r.rank): (r.doc, round(r.score, 6)) for r in term_batch(index, req, 10).collect()}
    for q, t in [(1, "red"), (2, "fox"), (3, "fox")]:
        single = hits(term_search(index, t))
        assert [tb[(q, i + 1)] for i in range(len(single))] == single
    pb = sorted(r.doc for r in prefix_batch(index, req, 10).collect() if r.qkey == 4)
    assert pb == [1, 2, 3, 5]
    fb = {r.doc for r in fuzzy_batch(index, req, 10).collect() if r.qkey == 2}
    assert fb == {1, 2, 3, 4}
    ph = spark.createDataFrame([(9, "red fox")], "qkey long, text string")
    assert sorted(r.doc for r in phrase_batch(index, ph, 10).collect()) == [1, 2]


def test_fuzzy_keeps_the_best_documents_of_frequent_terms(spark):
    """Short result lists are the beginnings of long ones, though each term sends few documents."""
    rows = [(i, ("lake", "lane", "bake", "lakes")[i % 4] + " shore" * (i % 7)) for i in range(90)]
    index = build_index(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").persist()
    every = hits(fuzzy_search(index, "lake", 2, 100))
    assert len(every) == 90
    assert hits(fuzzy_search(index, "lake", 2, 5)) == every[:5]
    assert hits(fuzzy_search(index, "lake", 2, 30)) == every[:30]


def test_spelling_variants_are_not_broadcast(spark, index, monkeypatch):
    plans = []
    monkeypatch.setattr(search, "stored", lambda df, job: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    out = fuzzy_batch(index, spark.createDataFrame([(1, "fxx"), (2, "bot")], "qkey long, text string"), 5)
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
    assert sorted((r.qkey, r.doc) for r in out.collect()) == [(1, 1), (1, 2), (1, 3), (2, 4)]
