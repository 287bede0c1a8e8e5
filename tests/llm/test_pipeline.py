import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, odd_docs):
    base = tmp_path_factory.mktemp("tables")
    odd_docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, 0), (8, 0)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    return str(base)


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    assert ids.count(8) == 1 and 2 not in ids  # a repeated row and an exact copy
    assert {1, 6, 7, 8, 9, None} <= set(ids)


def test_the_run_ends_in_tokens(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert out.count() > 0 and all(len(r.ids) == r.n_tokens for r in out.select("ids", "n_tokens").collect())


CLASHING = ("score", "terms", "removed_words", "of_copies", "of_doc", "component_id", "row", "c0")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:4])
def test_further_columns_of_any_name_are_kept(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    docs = docs.selectExpr("*", *(f"concat('{c}', doc_id) as {c}" for c in CLASHING))
    out = stage(spark, docs, tables)
    rows = out.collect()
    assert out.columns == docs.columns and rows
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_an_id_with_two_texts_loses_only_the_copy(spark, tables):
    rows = [(1, "one two three four five"), (2, "one two three four five"), (2, "quite another text without any copy"), (None, "one two three four five")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tables).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [rows[0], rows[2]]
