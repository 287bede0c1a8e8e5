"""An index that takes in new documents, and stems learned from a collection."""

import pytest

from searchlink.operators.index import build_index
from searchlink.operators.stems import learn_stems, stem_search
from searchlink.plans.editions import EDITION_WORD_SEARCH_SQL, LEARNED_WORD_STEMS_SQL, edition_word_search, learned_word_stems
from searchlink.plans.pages import UPDATED_INDEX_SEARCH_SQL, updated_index_search
from tests.oracle import assert_same


@pytest.mark.parametrize("cutoff", ["2016-11-25 00:00:00", "2000-01-01 00:00:00"])
def test_the_cutoff_changes_no_hit(spark, sf0001, cutoff):
    assert_same(updated_index_search(spark, sf0001, cutoff=cutoff), sf0001, UPDATED_INDEX_SEARCH_SQL)


def test_odd_revisions(spark, odd_dir):
    assert_same(updated_index_search(spark, odd_dir), odd_dir, UPDATED_INDEX_SEARCH_SQL)


def test_learned_stems_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(learned_word_stems(spark, folder), folder, LEARNED_WORD_STEMS_SQL)
    assert_same(edition_word_search(spark, sf001), sf001, EDITION_WORD_SEARCH_SQL)


def test_a_search_finds_all_forms_by_any_table_of_stems(spark):
    # Made-up words with endings.
    texts = ["kaven kavena", "Kaven kavena kavenesk", "kavena kavenesk", "kavernit", "morin", "morinesk", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    stems = learn_stems(docs, "id", "text")
    assert {r.term: r.stem for r in stems.collect()} == {w: "kaven" if w[:5] == "kaven" else w for w in ("kaven", "kavena", "kavenesk", "kavernit", "morin", "morinesk")}
    index = build_index(docs, "id", "text", stop_words=None, positions=False)
    found = lambda table, word: {r.doc for r in stem_search(index, table, spark.createDataFrame([(0, word)], "qkey long, text string")).collect()}
    assert found(stems, "Kavenesk") == {0, 1, 2} and found(stems, "morin") == {4} and found(stems, "absent") == set()
    assert found(spark.createDataFrame([("morinesk", "morin")], "term string, stem string"), "morinesk") == {4, 5}
