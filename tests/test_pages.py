"""Page-body jobs against DuckDB SQL, and laws of the page index."""

import pytest
from pyspark.sql import functions as F

from searchlink.plans import pages as P
from searchlink.sources import tables
from tests.oracle import assert_same

CASES = [
    (P.flatten_page_paragraphs, P.FLATTEN_PAGE_PARAGRAPHS_SQL),
    (P.page_index_build, P.PAGE_INDEX_BUILD_SQL),
    (P.page_index_stats, P.PAGE_INDEX_STATS_SQL),
    (P.page_term_df_top, P.PAGE_TERM_DF_TOP_SQL),
    (P.page_term_vectors, P.PAGE_TERM_VECTORS_SQL),
    (P.page_stem_postings, P.PAGE_STEM_POSTINGS_SQL),
    (P.page_term_offsets, P.PAGE_TERM_OFFSETS_SQL),
    (P.latest_page_revisions, P.LATEST_PAGE_REVISIONS_SQL),
    (P.search_page_phrase, P.SEARCH_PAGE_PHRASE_SQL),
    (P.related_pages, P.RELATED_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [CASES[0], CASES[6], CASES[7]], ids=["flatten", "offsets", "latest"])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_offsets_point_at_tokens(spark, sf0001):
    offs = P.page_term_offsets(spark, sf0001)
    bodies = P.flatten_page_paragraphs(spark, sf0001).select("revision_id", "body")
    bad = offs.join(bodies, "revision_id").where(
        F.lower(F.substring("body", F.col("start_offset") + 1, F.col("end_offset") - F.col("start_offset"))) != F.col("term")
    )
    assert bad.count() == 0


def test_stemming_keeps_tf_total(spark, sf0001):
    stem = P.page_stem_postings(spark, sf0001).groupBy("revision_id").agg(F.sum("tf").alias("a"))
    plain = P.page_index_build(spark, sf0001).groupBy("revision_id").agg(F.sum("tf").alias("b"), F.first("dl").alias("dl"))
    j = stem.join(plain, "revision_id")
    assert j.where((F.col("a") != F.col("b")) | (F.col("b") != F.col("dl"))).count() == 0
    assert j.count() == plain.count()


def test_any_terms_search_ranks(spark, sf0001):
    out = P.page_search_any_terms(spark, sf0001)
    assert out.where((F.col("rank") < 1) | (F.col("rank") > 10)).count() == 0
    assert out.groupBy("query_id", "rank").count().where("count > 1").count() == 0


@pytest.mark.parametrize("job", [P.page_stem_postings, P.page_term_vectors, P.page_term_offsets])
def test_tasks_hold_a_bounded_share_of_the_texts(spark, sf001, monkeypatch, job):
    """More text gives more tasks; the partitions are not merged again by their small shuffled size."""
    monkeypatch.setattr(tables, "TASK_TEXT_BYTES", 20_000)
    n = tables.text_partitions(spark, sf001, "articles")
    plan = P.page_documents(spark, sf001)
    assert n > 2 * spark.sparkContext.defaultParallelism and plan.rdd.getNumPartitions() == n
    assert f", {n})" in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
