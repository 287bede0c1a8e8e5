"""Jobs over page revisions: flattening, the page-body index, its statistics and searches.

Documents are distinct ``articles`` rows with a non-null paragraph array, keyed by
``revision_id``; every revision is its own document. The body is the non-null paragraphs
joined by one space and cleaned like titles. Rows are hash-partitioned by ``revision_id``
before de-duplication, so the de-duplication, the per-document index aggregation and the
per-document windows all reuse one shuffle of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scoring import bm25, bm25_idf, rank_key, tfidf
from ..functions.text import (
    ENGLISH_STOP_WORDS,
    clean_text,
    flatten_paragraphs,
    plural_stem,
    positioned_terms,
    stop_word_array,
    token_array,
)
from ..operators.index import TextIndex, build_index, load_index, query_term_postings, save_index
from ..operators.linkage import keyed_terms
from ..operators.search import analysed_terms, phrase_search
from ..operators.shards import best_by_shard, search_long_texts
from ..operators.topk import by_score, check_k, top_k, top_k_per_group
from ..operators.minhash import near_duplicate_pairs, shingles
from ..operators.upsert import batch_heads, changed_heads, empty_state, replace_documents, upsert
from ..sources.tables import Stopwatch, VERSION, append_timing, read_table, run_day, stored, text_partitions, work_dir
from .titles import _STOP_SQL

DEFAULT_PAGE_PHRASE = "rights reserved"


def distinct_revisions(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    cols = cols or ("page_id", "revision_id", "title", "revised_at", "ingested_at", "paragraphs")
    arts = read_table(spark, base_dir, "articles").select(*cols)
    return arts.repartition(text_partitions(spark, base_dir, "articles"), "revision_id").distinct()


def page_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(revision_id, page_id, body)`` for revisions with a paragraph array."""
    return (
        distinct_revisions(spark, base_dir, "revision_id", "page_id", "paragraphs")
        .where(F.col("paragraphs").isNotNull())
        .select("revision_id", "page_id", flatten_paragraphs("paragraphs").alias("body"))
    )


def page_index(spark: SparkSession, base_dir: str, positions: bool = True) -> TextIndex:
    return build_index(page_documents(spark, base_dir), "revision_id", "body", positions=positions)


def flatten_page_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned text per revision with a paragraph array (null elements skipped)."""
    return page_documents(spark, base_dir)


BODY_SQL = r"""
SELECT DISTINCT revision_id, page_id,
       regexp_replace(replace(array_to_string(list_filter(paragraphs, lambda x: x IS NOT NULL), ' '), '_', ' '),
                      '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS body
FROM articles WHERE paragraphs IS NOT NULL
"""
FLATTEN_PAGE_PARAGRAPHS_SQL = BODY_SQL

PAGE_TOKENS_SQL = rf"""
WITH d AS ({BODY_SQL}),
t AS (SELECT revision_id, regexp_extract_all(lower(body), '[a-z0-9]+') AS t FROM d),
ex AS (SELECT revision_id, unnest(t) AS term, unnest(range(len(t))) AS pos FROM t)
SELECT revision_id, term, CAST(pos AS INTEGER) AS pos FROM ex WHERE term NOT IN ({_STOP_SQL})
"""

PAGE_POSTINGS_SQL = rf"""
WITH tok AS ({PAGE_TOKENS_SQL}),
dl AS (SELECT revision_id, count(*) AS dl FROM tok GROUP BY revision_id)
SELECT term, tok.revision_id, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(dl.dl) AS INTEGER) AS dl,
       list_sort(list(pos)) AS positions
FROM tok JOIN dl USING (revision_id) GROUP BY term, tok.revision_id
"""


def postings_table(index: TextIndex) -> DataFrame:
    return index.postings.select("term", F.col("doc").alias("revision_id"), "tf", "dl", "positions")


def page_index_build(spark: SparkSession, base_dir: str, out_dir: str | None = None, day: str | None = None) -> DataFrame:
    """Flatten, clean and index page bodies; save postings, terms and statistics as Parquet,
    count the indexed documents and append one elapsed-time row.

    Returns the saved postings ``(term, revision_id, tf, dl, positions)``.
    """
    out_dir = out_dir or work_dir(spark, "page_index_build")
    watch = Stopwatch()
    save_index(page_index(spark, base_dir), f"{out_dir}/index")
    saved = load_index(spark, f"{out_dir}/index")
    saved.docs.count()
    append_timing(spark, f"{out_dir}/timings", "page_index_build", watch.elapsed_ms(), run_day(day), VERSION)
    return postings_table(saved)


PAGE_INDEX_BUILD_SQL = PAGE_POSTINGS_SQL


def page_index_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per term: document frequency and collection frequency; with the document count and
    average length of the collection on every row."""
    index = page_index(spark, base_dir, positions=False)
    terms = index.terms.select("_blk", "term", F.col("df").cast("long"), "cf")
    return index.with_stats(terms).select(
        "term", "df", "cf", F.col("n_docs").cast("long").alias("n_docs"), F.col("avgdl").cast("double")
    )


PAGE_INDEX_STATS_SQL = rf"""
WITH p AS ({PAGE_POSTINGS_SQL}),
st AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM (SELECT DISTINCT revision_id, dl FROM p))
SELECT term, count(*) AS df, sum(tf) AS cf, st.n_docs, st.avgdl FROM p, st GROUP BY term, st.n_docs, st.avgdl
"""


def page_term_df_top(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most widespread page-body terms: df descending, cf descending, term."""
    terms = page_index(spark, base_dir, positions=False).terms.select("term", F.col("df").cast("long"), "cf")
    order = [F.col("df").desc(), F.col("cf").desc(), F.col("term").asc()]
    return top_k(terms, order, n).select("rank", "term", "df", "cf")


PAGE_TERM_DF_TOP_SQL = rf"""
WITH p AS ({PAGE_POSTINGS_SQL}),
t AS (SELECT term, count(*) AS df, sum(tf) AS cf FROM p GROUP BY term)
SELECT row_number() OVER (ORDER BY df DESC, cf DESC, term) AS rank, term, df, cf FROM t QUALIFY rank <= 100
"""


def page_term_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each revision's distinct terms with their frequencies, sorted by term."""
    p = page_index(spark, base_dir, positions=False).postings
    return p.groupBy(F.col("doc").alias("revision_id")).agg(
        F.array_sort(F.collect_list(F.struct("term", "tf"))).alias("terms")
    )


PAGE_TERM_VECTORS_SQL = rf"""
WITH p AS ({PAGE_POSTINGS_SQL})
SELECT revision_id, list_sort(list({{'term': term, 'tf': tf}})) AS terms FROM p GROUP BY revision_id
"""


def page_stem_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings merged by plural-stripped stem: tf summed, distinct merged terms counted."""
    p = page_index(spark, base_dir, positions=False).postings
    return (
        p.withColumn("stem", plural_stem("term"))
        .groupBy("stem", F.col("doc").alias("revision_id"))
        .agg(F.sum("tf").cast("long").alias("tf"), F.count(F.lit(1)).alias("n_terms"))
    )


PAGE_STEM_POSTINGS_SQL = rf"""
WITH p AS ({PAGE_POSTINGS_SQL}),
s AS (
  SELECT *, CASE
    WHEN suffix(term, 'ies') AND NOT suffix(term, 'eies') AND NOT suffix(term, 'aies') THEN left(term, length(term) - 3) || 'y'
    WHEN suffix(term, 'es') AND NOT suffix(term, 'aes') AND NOT suffix(term, 'ees') AND NOT suffix(term, 'oes') THEN left(term, length(term) - 1)
    WHEN suffix(term, 's') AND NOT suffix(term, 'us') AND NOT suffix(term, 'ss') THEN left(term, length(term) - 1)
    ELSE term END AS stem
  FROM p
)
SELECT stem, revision_id, sum(tf)::BIGINT AS tf, count(*) AS n_terms FROM s GROUP BY stem, revision_id
"""


def page_term_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character offsets of every indexed token in each body, for highlighting.

    The body is split into pieces, each a run of separators followed by one token; a
    running sum of piece lengths within the revision gives each token's end offset. The
    window runs inside the partitions produced by the de-duplication shuffle.
    """
    docs = page_documents(spark, base_dir)
    pieces = docs.select(
        "revision_id",
        F.posexplode(F.regexp_extract_all("body", F.lit(r"[^A-Za-z0-9]*[A-Za-z0-9]+"), 0)).alias("pos", "piece"),
    )
    w = Window.partitionBy("revision_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tok = pieces.select(
        "revision_id", "pos",
        F.regexp_extract("piece", r"[A-Za-z0-9]+$", 0).alias("token"),
        F.sum(F.length("piece")).over(w).alias("end_offset"),
    )
    stops = stop_word_array(ENGLISH_STOP_WORDS)
    return tok.where(~F.array_contains(stops, F.lower("token"))).select(
        "revision_id",
        F.col("pos").cast("int").alias("pos"),
        F.lower("token").alias("term"),
        (F.col("end_offset") - F.length("token")).cast("int").alias("start_offset"),
        F.col("end_offset").cast("int").alias("end_offset"),
    )


PAGE_TERM_OFFSETS_SQL = rf"""
WITH d AS ({BODY_SQL}),
p AS (SELECT revision_id, regexp_extract_all(body, '[^A-Za-z0-9]*[A-Za-z0-9]+') AS pieces FROM d),
ex AS (SELECT revision_id, unnest(pieces) AS piece, unnest(range(len(pieces))) AS pos FROM p),
o AS (
  SELECT revision_id, pos, regexp_extract(piece, '[A-Za-z0-9]+$') AS token,
         sum(length(piece)) OVER (PARTITION BY revision_id ORDER BY pos) AS end_offset
  FROM ex
)
SELECT revision_id, CAST(pos AS INTEGER) AS pos, lower(token) AS term,
       CAST(end_offset - length(token) AS INTEGER) AS start_offset, CAST(end_offset AS INTEGER) AS end_offset
FROM o WHERE lower(token) NOT IN ({_STOP_SQL})
"""


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The current revision of each page: latest ``revised_at``, ties by largest id."""
    return revisions.groupBy("page_id").agg(
        F.max_by(F.struct("revision_id", "title", "revised_at"), F.struct("revised_at", "revision_id")).alias("cur"),
        F.count_distinct("revision_id").alias("n_revisions"),
    ).select(
        "page_id",
        F.col("cur.revision_id").alias("revision_id"),
        F.col("cur.title").alias("title"),
        F.col("cur.revised_at").alias("revised_at"),
        "n_revisions",
    )


def latest_page_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revision history reduced to each page's current revision and revision count."""
    return latest_revisions(distinct_revisions(spark, base_dir, "page_id", "revision_id", "title", "revised_at"))


LATEST_PAGE_REVISIONS_SQL = r"""
WITH d AS (SELECT DISTINCT page_id, revision_id, title, revised_at FROM articles)
SELECT page_id, arg_max(revision_id, (revised_at, revision_id)) AS revision_id,
       arg_max(title, (revised_at, revision_id)) AS title, max(revised_at) AS revised_at,
       count(DISTINCT revision_id) AS n_revisions
FROM d GROUP BY page_id
"""


def search_page_phrase(spark: SparkSession, base_dir: str, phrase: str = DEFAULT_PAGE_PHRASE, k: int = 10) -> DataFrame:
    """Top ``k`` revisions holding the phrase's words adjacent and in order."""
    check_k(k)
    hits = phrase_search(page_index(spark, base_dir), phrase, k)
    return hits.select("rank", F.col("doc").alias("revision_id"), "score")


SEARCH_PAGE_PHRASE_SQL = rf"""
WITH p AS ({PAGE_POSTINGS_SQL}),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT revision_id, dl FROM p)),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
sl AS (SELECT 0 AS slot, 'rights' AS term UNION ALL SELECT 1, 'reserved'),
idf AS (SELECT sum(ln(1 + (st.n - coalesce(df.df, 0) + 0.5) / (coalesce(df.df, 0) + 0.5))) AS idf
        FROM sl LEFT JOIN df USING (term), st),
occ AS (SELECT p.revision_id, sl.slot, unnest(p.positions) - sl.slot AS start FROM p JOIN sl USING (term)),
m AS (SELECT revision_id, start FROM occ GROUP BY revision_id, start HAVING count(DISTINCT slot) = 2),
tf AS (SELECT revision_id, count(*) AS tf FROM m GROUP BY revision_id),
s AS (
  SELECT tf.revision_id, idf.idf * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * d.dl / st.avgdl)) AS score
  FROM tf JOIN (SELECT DISTINCT revision_id, dl FROM p) d USING (revision_id), idf, st
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, revision_id) AS rank, revision_id, score
FROM s QUALIFY rank <= 10
"""


def page_search_any_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Free-text search of page bodies: the ``k`` best revisions of every logged request by
    summed BM25 over the request's words (cleaned and analysed like bodies)."""
    check_k(k)
    req = (
        read_table(spark, base_dir, "query_log")
        .select("query_id", "query_text")
        .where(F.col("query_text").isNotNull() & (F.length(F.trim("query_text")) > 0))
        .distinct()
    )
    keyed = req.select("query_id", clean_text("query_text").alias("qkey"))
    texts = keyed.select("qkey").distinct().withColumn("text", F.col("qkey"))
    hits = search_long_texts(page_index(spark, base_dir, positions=False), analysed_terms(texts), k)
    return keyed.join(hits, "qkey").select("query_id", "rank", F.col("doc").alias("revision_id"), "score")


DEFAULT_CUTOFF = "2016-11-25 00:00:00"


def page_index_upsert(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Merge newly ingested revisions into an existing page-body index.

    The existing index holds each page's current revision among rows ingested before
    ``cutoff``; the rows ingested since are upserted by page, superseded postings are
    removed, and the merged index is written as Parquet and returned.
    """
    out_dir = out_dir or work_dir(spark, "page_index_upsert")
    arts = read_table(spark, base_dir, "articles")
    at = F.lit(cutoff).cast(arts.schema["ingested_at"].dataType)
    h0, p0 = empty_state(spark)
    h1, p1 = upsert(h0, p0, arts.where(F.col("ingested_at") < at))
    h1.write.mode("errorifexists").parquet(f"{out_dir}/existing/heads")
    p1.write.mode("errorifexists").parquet(f"{out_dir}/existing/postings")
    h1 = spark.read.parquet(f"{out_dir}/existing/heads")
    p1 = spark.read.parquet(f"{out_dir}/existing/postings")
    h2, p2 = upsert(h1, p1, arts.where(F.col("ingested_at") >= at))
    h2.write.mode("errorifexists").parquet(f"{out_dir}/merged/heads")
    p2.write.mode("errorifexists").parquet(f"{out_dir}/merged/postings")
    return spark.read.parquet(f"{out_dir}/merged/postings").select("term", "page_id", "revision_id", "tf")


CURRENT_PAGE_POSTINGS_SQL = rf"""
WITH d AS (SELECT DISTINCT page_id, revision_id, revised_at, paragraphs FROM articles),
cur AS (SELECT page_id, arg_max(revision_id, (revised_at, revision_id)) AS revision_id FROM d GROUP BY page_id),
body AS (
  SELECT d.page_id, d.revision_id,
         regexp_replace(replace(array_to_string(list_filter(d.paragraphs, lambda x: x IS NOT NULL), ' '), '_', ' '),
                        '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS body
  FROM d JOIN cur USING (page_id, revision_id) WHERE d.paragraphs IS NOT NULL
),
tok AS (SELECT page_id, revision_id, unnest(regexp_extract_all(lower(body), '[a-z0-9]+')) AS term FROM body)
SELECT term, page_id, revision_id, CAST(count(*) AS INTEGER) AS tf FROM tok
WHERE term NOT IN ({_STOP_SQL}) GROUP BY term, page_id, revision_id
"""
PAGE_INDEX_UPSERT_SQL = CURRENT_PAGE_POSTINGS_SQL


def near_copies(revisions: DataFrame, threshold: float) -> DataFrame:
    """``page_a``, ``page_b`` and ``jaccard`` of near copies among the current revisions of each page."""
    cur = revisions.groupBy("page_id").agg(
        F.max_by(F.struct("revision_id", "paragraphs"), F.struct("revised_at", "revision_id")).alias("c")
    ).where(F.col("c.paragraphs").isNotNull())
    # Tokens get a column of their own: inside the shingle expression they would be cut again for every shingle.
    tokens = cur.select(F.col("page_id").alias("doc"), token_array(flatten_paragraphs("c.paragraphs")).alias("tokens"))
    docs = tokens.select("doc", shingles(F.col("tokens")).alias("sh"))
    return near_duplicate_pairs(docs, threshold).select(
        F.col("doc_a").alias("page_a"), F.col("doc_b").alias("page_b"), F.col("jaccard").cast("double")
    )


def near_duplicate_pages(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current page revisions whose bodies are near copies: Jaccard similarity of
    their 5-token shingle sets (stop words kept) at least ``threshold``."""
    return near_copies(read_table(spark, base_dir, "articles"), threshold)


def mirrored_page_copies(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Near copies among the current revisions of the encyclopedia and of a mirror of it."""
    columns = ["page_id", "revision_id", "revised_at", "paragraphs"]
    both = [read_table(spark, base_dir, t).select(*columns) for t in ("articles", "mirror_articles")]
    return near_copies(both[0].unionByName(both[1]), threshold)


def logged_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct texts of all logged requests."""
    return read_table(spark, base_dir, "query_log").select("query_text").where(F.col("query_text").isNotNull()).distinct()


def body_words(text: str) -> Column:
    """The distinct words of a request, analysed like page bodies."""
    return F.array_distinct(F.transform(positioned_terms(clean_text(text)), lambda x: x["term"]))


#: Scoring settings of the index: similarity formula, with or without document lengths.
RANKING_SETTINGS = {
    "bm25": lambda: bm25("tf", "dl", "df", "n_docs", "avgdl"),
    "bm25_no_norms": lambda: bm25("tf", "dl", "df", "n_docs", "avgdl", b=0.0),
    "classic": lambda: tfidf("tf", "dl", "df", "n_docs"),
    "classic_no_norms": lambda: tfidf("tf", "dl", "df", "n_docs", omit_norms=True),
}


def page_ranking_settings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best revisions of every logged request under each scoring setting, with the rank
    that BM25 gives them. Postings are fetched once and carry one weight per setting."""
    check_k(k)
    keyed, queries = keyed_terms(logged_texts(spark, base_dir), body_words("query_text"))
    index = page_index(spark, base_dir, positions=False)
    postings = stored(index.postings_of(queries.select("_blk", "term").distinct()), "ranking-postings")
    df = postings.groupBy("_blk", "term").agg(F.sum("n").alias("df"))
    weighted = index.with_stats(postings.join(df, ["_blk", "term"])).select(
        "_blk", "doc", "term", "df", *(weight().alias(name) for name, weight in RANKING_SETTINGS.items())
    )
    weighted = stored(weighted, "ranking-weights")
    hits = None
    for name in RANKING_SETTINGS:
        found = best_by_shard(weighted.withColumn("w", F.col(name)), queries, k).withColumn("setting", F.lit(name))
        hits = found if hits is None else hits.unionByName(found)
    hits = stored(hits, "ranking-hits")
    bm25_ranks = hits.where(F.col("setting") == "bm25").select("_blk", "qkey", "doc", F.col("rank").alias("bm25_rank"))
    return keyed.join(hits.join(bm25_ranks, ["_blk", "qkey", "doc"], "left"), ["_blk", "qkey"]).select(
        "query_text", "setting", "rank", F.col("doc").alias("revision_id"), "score", "bm25_rank"
    )


def _ranking_sql(setting: str, weight: str) -> str:
    return f"""
SELECT query_text, '{setting}' AS setting, row_number() OVER (PARTITION BY query_text ORDER BY round(sum({weight}), 6) DESC, revision_id) AS rank,
       revision_id, sum({weight}) AS score
FROM h GROUP BY query_text, revision_id QUALIFY rank <= 10"""


PAGE_RANKING_SETTINGS_SQL = rf"""
WITH p AS ({PAGE_POSTINGS_SQL}),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT revision_id, dl FROM p)),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT query_text, unnest(regexp_extract_all(lower(regexp_replace(replace(query_text, '_', ' '), '[^a-zA-Z0-9 	

]', '', 'g')), '[a-z0-9]+')) AS term
      FROM query_log WHERE query_text IS NOT NULL),
h AS (SELECT DISTINCT query_text, revision_id, term, tf, dl, df, n, avgdl, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf FROM q JOIN p USING (term) JOIN df USING (term), st),
r AS ({" UNION ALL ".join(f"({_ranking_sql(s, w)})" for s, w in (
    ("bm25", "idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))"),
    ("bm25_no_norms", "idf * tf * 2.2 / (tf + 1.2)"),
    ("classic", "sqrt(tf) * (1 + ln((n + 1) / (df + 1))) / sqrt(dl)"),
    ("classic_no_norms", "sqrt(tf) * (1 + ln((n + 1) / (df + 1)))"),
))})
SELECT r.*, b.rank AS bm25_rank FROM r LEFT JOIN r b ON b.setting = 'bm25' AND b.query_text = r.query_text AND b.revision_id = r.revision_id
"""


def page_search_snippets(spark: SparkSession, base_dir: str, k: int = 10, width: int = 20) -> DataFrame:
    """The ``k`` best revisions of every logged request, each with the run of ``width`` tokens that
    holds the most of the request's words (the earliest such run).

    Only a run that ends with a searched word, or the first of the body, can be the earliest best
    one, so one window over the positions of the searched words finds it.
    """
    check_k(k)
    keyed, queries = keyed_terms(logged_texts(spark, base_dir), body_words("query_text"))
    index = page_index(spark, base_dir, positions=False)
    hits = stored(search_long_texts(index, queries, k), "snippet-hits")
    wanted = hits.select(F.col("doc").alias("revision_id")).distinct()
    bodies = stored(page_documents(spark, base_dir).join(wanted, "revision_id", "left_semi").select(F.col("revision_id").alias("doc"), "body"), "snippet-bodies")
    placed = bodies.select("doc", F.explode(positioned_terms("body")).alias("x")).select("doc", "x.term", "x.pos")
    found = hits.select("_blk", "qkey", "doc").join(queries, ["_blk", "qkey"]).join(placed, ["doc", "term"])
    run = Window.partitionBy("_blk", "qkey", "doc").orderBy("pos").rangeBetween(1 - width, 0)
    runs = found.select("_blk", "qkey", "doc", F.greatest(F.col("pos") - (width - 1), F.lit(0)).alias("first"), F.size(F.collect_set("term").over(run)).alias("n_words"))
    best = runs.groupBy("_blk", "qkey", "doc").agg(F.max(F.struct("n_words", (-F.col("first")).alias("before"))).alias("b"))
    pieces = F.regexp_extract_all("body", F.lit("[^A-Za-z0-9]*[A-Za-z0-9]+"), 0)
    upto = lambda n: F.char_length(F.array_join(F.slice("pieces", F.lit(1), n), ""))
    lead = F.char_length(F.regexp_extract(F.element_at("pieces", F.col("first") + 1), "^[^A-Za-z0-9]*", 0))
    shown = (
        hits.join(best, ["_blk", "qkey", "doc"]).join(bodies, "doc")
        .select("_blk", "qkey", "doc", "rank", "score", "b.n_words", (-F.col("b.before")).alias("first"), "body", pieces.alias("pieces"))
        .withColumns({"start_offset": (upto(F.col("first")) + lead).cast("int"), "end_offset": upto(F.col("first") + width).cast("int")})
    )
    return keyed.join(shown, ["_blk", "qkey"]).select(
        "query_text", "rank", F.col("doc").alias("revision_id"), "score", "n_words", "start_offset", "end_offset",
        F.substring("body", F.col("start_offset") + 1, F.col("end_offset") - F.col("start_offset")).alias("snippet"),
    )


def heads_index(heads: DataFrame) -> TextIndex:
    """Index over page revisions with a paragraph array, keyed by page."""
    texts = heads.where(F.col("paragraphs").isNotNull()).select("page_id", flatten_paragraphs("paragraphs").alias("body"))
    return build_index(texts, "page_id", "body", positions=False)


def updated_index_search(spark: SparkSession, base_dir: str, k: int = 10, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """The ``k`` best pages for every logged request, from a stored index that took in new revisions.

    The index holds each page's current revision as of ``cutoff``. Revisions ingested since replace
    those they supersede, and term and collection statistics follow by what changed.
    """
    check_k(k)
    out_dir = out_dir or work_dir(spark, "updated_index_search")
    arts = read_table(spark, base_dir, "articles").select("page_id", "revision_id", "revised_at", "ingested_at", "paragraphs")
    at = F.lit(cutoff).cast(arts.schema["ingested_at"].dataType)
    before = stored(batch_heads(arts.where(F.col("ingested_at") < at)), "updated-heads")
    save_index(heads_index(before), f"{out_dir}/as-of-cutoff")

    heads = before.select("page_id", "revision_id", "revised_at")
    changed = stored(changed_heads(heads, arts.where(F.col("ingested_at") >= at)), "updated-changes")
    old = load_index(spark, f"{out_dir}/as-of-cutoff")
    save_index(replace_documents(old, changed.select(F.col("page_id").alias("doc")), heads_index(changed)), f"{out_dir}/merged")

    keyed, queries = keyed_terms(logged_texts(spark, base_dir), body_words("query_text"))
    hits = search_long_texts(load_index(spark, f"{out_dir}/merged"), queries, k)
    current = heads.join(changed, "page_id", "left_anti").unionByName(changed.select(heads.columns)).select(F.col("page_id").alias("doc"), "revision_id")
    return keyed.join(hits.join(current, "doc"), ["_blk", "qkey"]).select("query_text", "rank", F.col("doc").alias("page_id"), "revision_id", "score")


UPDATED_INDEX_SEARCH_SQL = rf"""
WITH p AS ({CURRENT_PAGE_POSTINGS_SQL}),
dl AS (SELECT page_id, sum(tf) AS dl FROM p GROUP BY page_id),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM dl),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT query_text, unnest(regexp_extract_all(lower(regexp_replace(replace(query_text, '_', ' '), '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), '[a-z0-9]+')) AS term
      FROM query_log WHERE query_text IS NOT NULL),
s AS (SELECT query_text, page_id, revision_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
      FROM q JOIN p USING (term) JOIN df USING (term) JOIN dl USING (page_id), st GROUP BY ALL)
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY round(score, 6) DESC, page_id) AS rank, page_id, revision_id, score
FROM s QUALIFY rank <= 10
"""


def related_pages(spark: SparkSession, base_dir: str, k: int = 10, n_terms: int = 25) -> DataFrame:
    """The ``k`` pages most related to each page, by BM25 over the page's characteristic terms.

    These are the ``n_terms`` terms with the highest ``tf * idf`` among those that occur elsewhere.
    Each page is a query of its own, which visits the other pages shard by shard.
    """
    check_k(k)
    index = heads_index(batch_heads(read_table(spark, base_dir, "articles").select("page_id", "revision_id", "revised_at", "paragraphs")))
    index.postings, index.docs, index.tokens = stored(index.postings, "related-postings"), stored(index.docs, "related-docs"), None
    shared = index.with_stats(index.postings.join(index.terms.where(F.col("df") >= 2), ["_blk", "term"]))
    weight = rank_key(F.col("tf") * bm25_idf("df", "n_docs"))
    terms = top_k_per_group(shared.withColumn("weight", weight), ["doc"], [F.col("weight").desc(), F.col("term").asc()], n_terms)
    queries = stored(terms.select("_blk", F.col("doc").alias("qkey"), "term"), "related-terms")
    # The page itself may be among its own hits, so one more is asked for.
    hits = best_by_shard(stored(query_term_postings(index, queries), "related-weights"), queries, k + 1).where(F.col("doc") != F.col("qkey"))
    return top_k_per_group(hits.drop("rank"), ["qkey"], by_score(), k).select(
        F.col("qkey").alias("page_id"), "rank", F.col("doc").alias("related_id"), "score"
    )


RELATED_PAGES_SQL = rf"""
WITH p AS ({CURRENT_PAGE_POSTINGS_SQL}),
dl AS (SELECT page_id, sum(tf) AS dl FROM p GROUP BY page_id),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM dl),
t AS (SELECT term, count(*) AS df, ln(1 + (any_value(n) - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM p, st GROUP BY term),
w AS (SELECT page_id, term, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS w, round(tf * idf, 6) AS c, df
      FROM p JOIN t USING (term) JOIN dl USING (page_id), st),
q AS (SELECT page_id, term FROM w WHERE df >= 2 QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY c DESC, term) <= 25),
s AS (SELECT q.page_id, w.page_id AS related_id, sum(w.w) AS score FROM q JOIN w USING (term) WHERE w.page_id <> q.page_id GROUP BY ALL)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY round(score, 6) DESC, related_id) AS rank, related_id, score
FROM s QUALIFY rank <= 10
"""
