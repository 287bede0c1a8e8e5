"""Properties of the text index that keep searches and saved indexes fit for large tables."""

import glob

import pytest
from pyspark.sql import functions as F

from searchlink.operators.index import build_index, load_index, save_index
from searchlink.operators.retrieval import checked_broadcast, match_terms
from searchlink.operators.search import all_terms_search, fuzzy_search, phrase_search, prefix_search, term_search
from searchlink.plans.linkage import VISA_PETITIONS_VALIDATED_SQL, visa_petitions_validated
from searchlink.sources.tables import work_dir

from .oracle import assert_same


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(3000).select(F.col("id"), F.concat(F.lit("lake number "), F.col("id").cast("string")).alias("text"))


def test_other_terms_go_before_tokens_are_grouped(spark, docs):
    wanted = spark.createDataFrame([("", "q", "lake")], "_blk string, qkey string, term string")
    index = build_index(docs, "id", "text")
    plan = index.postings_of(wanted.select("_blk", "term"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.index("LeftSemi")
    lazy = match_terms(index, wanted, 5).collect()
    assert lazy == match_terms(index.persist(), wanted, 5).collect() and len(lazy) == 5


def test_a_term_of_every_document_spans_several_files(spark, docs):
    path = work_dir(spark, "test-index")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        save_index(build_index(docs, "id", "text"), path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    holding = [f for f in glob.glob(f"{path}/postings/*.parquet") if spark.read.parquet(f).where("term = 'lake'").count()]
    assert len(holding) > 1
    assert load_index(spark, path).postings.where("term = 'lake'").count() == 3000


def test_too_large_a_query_table_stops_instead_of_switching(spark):
    queries = spark.createDataFrame([("", "q", "lake")], "_blk string, qkey string, term string")
    assert checked_broadcast(queries).count() == 1
    with pytest.raises(ValueError, match="too many to broadcast"):
        checked_broadcast(queries, max_bytes=10)


def test_petition_ties_do_not_depend_on_row_order(spark, odd_dir):
    assert_same(visa_petitions_validated(spark, odd_dir), odd_dir, VISA_PETITIONS_VALIDATED_SQL)


def scans(df):
    """The scans in a physical plan, with the filters that reach the files."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]


def test_a_saved_index_reads_only_the_searched_terms(spark, docs):
    path = work_dir(spark, "test-index")
    index = build_index(docs, "id", "text")
    save_index(index, path)
    saved = load_index(spark, path)
    searches = {
        "EqualTo(term,lake)": lambda i: term_search(i, "Lake", 3), "StringStartsWith(term,299)": lambda i: prefix_search(i, "299", 3),
        "In(term, [17,lake])": lambda i: all_terms_search(i, ["lake", "17"], 3), "In(term, [17,number])": lambda i: phrase_search(i, "Number 17", 3),
    }
    for pushed, search in searches.items():
        read = scans(search(saved))
        with_terms = [line for line in read if "term:string" in line]
        assert with_terms and all(pushed in line for line in with_terms), (pushed, read)
        # Stored statistics are read instead of counting documents again.
        assert search(saved).collect() == search(index).collect() != []
    assert fuzzy_search(saved, "lakr", 1, 3).collect() == fuzzy_search(index, "lakr", 1, 3).collect()
    assert not any("/docs]" in line for line in scans(term_search(saved, "lake")))
