"""Title jobs against DuckDB SQL over the same tables."""

import pytest

from searchlink.plans import titles as T
from tests.oracle import assert_same

CASES = [
    (T.clean_titles, T.CLEAN_TITLES_SQL),
    (T.title_tokens, T.TITLE_TOKENS_SQL),
    (T.title_keyword_terms, T.TITLE_KEYWORD_TERMS_SQL),
    (T.title_ngrams, T.TITLE_NGRAMS_SQL),
    (T.cleaned_title_collisions, T.CLEANED_TITLE_COLLISIONS_SQL),
    (T.title_index_build, T.TITLE_INDEX_SQL),
    (T.index_save_reload, T.INDEX_SAVE_RELOAD_SQL),
    (T.search_title_term_bm25, T.SEARCH_TITLE_TERM_BM25_SQL),
    (T.search_title_term_tfidf, T.SEARCH_TITLE_TERM_TFIDF_SQL),
    (T.search_title_prefix, T.SEARCH_TITLE_PREFIX_SQL),
    (T.search_title_fuzzy, T.SEARCH_TITLE_FUZZY_SQL),
    (T.search_title_phrase, T.SEARCH_TITLE_PHRASE_SQL),
    (T.search_title_all_terms, T.SEARCH_TITLE_ALL_TERMS_SQL),
    (T.search_title_any_term, T.SEARCH_TITLE_ANY_TERM_SQL),
    (T.search_title_match_all, T.SEARCH_TITLE_MATCH_ALL_SQL),
    (T.title_index_stats, T.TITLE_INDEX_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_sample_is_repeatable(spark, sf001):
    a = [r.page_id for r in T.sample_query_titles(spark, sf001, seed=7).collect()]
    b = [r.page_id for r in T.sample_query_titles(spark, sf001, seed=7).collect()]
    assert a == b and len(a) == len(set(a))
    c = [r.page_id for r in T.sample_query_titles(spark, sf001, seed=8).collect()]
    assert a != c
