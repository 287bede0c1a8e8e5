"""Jobs over the encyclopedia title dump: cleaning, analysis, indexing and title search.

Every job takes ``(spark, base_dir)``: ``base_dir`` holds the ``titles`` table (and
``query_log`` for request-driven jobs). Title documents are the distinct title rows with a
non-null ``page_title``, keyed by ``page_id``; their text is the cleaned title.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ENGLISH_STOP_WORDS, clean_text, ngram_array, positioned_terms
from ..operators.index import TextIndex, build_index, save_index, load_index
from ..operators.refinding import refind
from ..operators.search import (
    all_terms_search,
    any_term_search,
    fuzzy_search,
    match_all,
    phrase_search,
    prefix_search,
    term_search,
)
from ..sources.tables import (
    Stopwatch,
    VERSION,
    append_timing,
    read_table,
    run_day,
    work_dir,
)

# Parameters of the registered title searches.
DEFAULT_TERM = "lake"
DEFAULT_PREFIX = "vel"
DEFAULT_FUZZY = "lakr"
DEFAULT_PHRASE = "lake velmira"
DEFAULT_ALL_TERMS = ("lake", "velmira")
DEFAULT_ANY_TERMS = ("lake", "river")


def distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct title rows (a hash aggregate over the three columns)."""
    return read_table(spark, base_dir, "titles").select("page_id", "page_namespace", "page_title").distinct()


def title_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(page_id, page_namespace, page_title, clean_title)`` for titles with text."""
    return (
        distinct_titles(spark, base_dir)
        .where(F.col("page_title").isNotNull())
        .withColumn("clean_title", clean_text("page_title"))
    )


def title_index(spark: SparkSession, base_dir: str) -> TextIndex:
    """Positional index over cleaned, lower-cased titles without English stop words."""
    return build_index(title_documents(spark, base_dir), "page_id", "clean_title")


def postings_view(index: TextIndex, doc_name: str = "page_id") -> DataFrame:
    return index.postings.select(
        "term", F.col("doc").alias(doc_name), "tf", "dl", "positions"
    )


def hits_view(hits: DataFrame, doc_name: str = "page_id") -> DataFrame:
    return hits.select(F.col("rank").cast("long"), F.col("doc").alias(doc_name), F.col("score").cast("double"))


# ---------------------------------------------------------------- cleaning and analysis


def clean_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searchable text of every distinct title row: underscores to spaces, then everything
    but ASCII letters, digits and whitespace deleted. Null titles stay null."""
    return distinct_titles(spark, base_dir).select(
        "page_id", "page_namespace", clean_text("page_title").alias("clean_title")
    )


CLEAN_TITLES_SQL = r"""
SELECT DISTINCT page_id, page_namespace,
       regexp_replace(replace(page_title, '_', ' '), '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS clean_title
FROM titles
"""


def title_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token table ``(page_id, pos, term)``; positions count stop words, which are dropped."""
    return title_documents(spark, base_dir).select(
        "page_id", F.explode(positioned_terms("clean_title")).alias("x")
    ).select("page_id", F.col("x.pos").cast("int").alias("pos"), F.col("x.term").alias("term"))


_STOP_SQL = ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS)

TITLE_TOKENS_SQL = rf"""
WITH docs AS (
  SELECT DISTINCT page_id, page_title FROM titles WHERE page_title IS NOT NULL
), toks AS (
  SELECT page_id,
         regexp_extract_all(lower(regexp_replace(replace(page_title, '_', ' '),
                            '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), '[a-z0-9]+') AS t
  FROM docs
), ex AS (
  SELECT page_id, unnest(t) AS term, unnest(range(len(t))) AS pos FROM toks
)
SELECT page_id, CAST(pos AS INTEGER) AS pos, term FROM ex WHERE term NOT IN ({_STOP_SQL})
"""


def title_keyword_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each whole cleaned title as one case-sensitive keyword term (non-empty titles only)."""
    return (
        title_documents(spark, base_dir)
        .where(F.length("clean_title") > 0)
        .select(F.col("clean_title").alias("keyword"), "page_id")
    )


TITLE_KEYWORD_TERMS_SQL = r"""
WITH d AS (
  SELECT DISTINCT page_id,
         regexp_replace(replace(page_title, '_', ' '), '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS kw
  FROM titles WHERE page_title IS NOT NULL
)
SELECT kw AS keyword, page_id FROM d WHERE length(kw) > 0
"""


def title_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character n-grams (2 to 5) inside each title token, counted per title."""
    toks = title_tokens(spark, base_dir)
    grams = toks.select("page_id", F.explode(ngram_array(F.col("term"))).alias("ngram"))
    return grams.groupBy("ngram", "page_id").agg(F.count(F.lit(1)).cast("int").alias("tf"))


TITLE_NGRAMS_SQL = rf"""
WITH tok AS ({TITLE_TOKENS_SQL}),
g AS (
  SELECT page_id, substring(term, s, n) AS ngram
  FROM tok, range(2, 6) r(n), range(1, 300) q(s)
  WHERE s + n - 1 <= length(term)
)
SELECT ngram, page_id, CAST(count(*) AS INTEGER) AS tf FROM g GROUP BY ngram, page_id
"""


def cleaned_title_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article titles (namespace 0) that clean to the same text; the index cannot tell them
    apart. Returns the shared cleaned title with its sorted page ids."""
    d = (
        distinct_titles(spark, base_dir)
        .where((F.col("page_namespace") == 0) & F.col("page_title").isNotNull())
        .select("page_id", clean_text("page_title").alias("clean_title"))
    )
    g = d.groupBy("clean_title").agg(
        F.count_distinct("page_id").alias("n_pages"), F.array_sort(F.collect_set("page_id")).alias("page_ids")
    )
    return g.where(F.col("n_pages") >= 2)


CLEANED_TITLE_COLLISIONS_SQL = r"""
WITH d AS (
  SELECT DISTINCT page_id,
         regexp_replace(replace(page_title, '_', ' '), '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS clean_title
  FROM titles WHERE page_namespace = 0 AND page_title IS NOT NULL
)
SELECT clean_title, count(DISTINCT page_id) AS n_pages, list_sort(list(DISTINCT page_id)) AS page_ids
FROM d GROUP BY clean_title HAVING count(DISTINCT page_id) >= 2
"""


def sample_query_titles(spark: SparkSession, base_dir: str, seed: int = 42, fraction: float = 0.01, k: int = 1000) -> DataFrame:
    """Up to ``k`` query titles from a ``fraction`` sample of cleaned titles.

    Each title is kept independently when a hash of ``(seed, page_id)``, read as a uniform
    number in [0, 1), falls below ``fraction``; the same seed gives the same rows on any
    cluster layout. Of the kept rows the ``k`` with the lowest ``page_id`` are returned.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("page_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = title_documents(spark, base_dir).where(u < F.lit(fraction))
    return kept.select("page_id", "clean_title").orderBy("page_id").limit(k)


# ---------------------------------------------------------------- index build


def title_index_build(spark: SparkSession, base_dir: str, out_dir: str | None = None, day: str | None = None) -> DataFrame:
    """Build the title index, save its tables as Parquet, count the indexed documents and
    append one elapsed-time row stamped with the run day and version.

    Returns the postings ``(term, page_id, tf, dl, positions)`` read back from storage.
    """
    out_dir = out_dir or work_dir(spark, "title_index_build")
    watch = Stopwatch()
    index = title_index(spark, base_dir)
    save_index(index, f"{out_dir}/index")
    saved = load_index(spark, f"{out_dir}/index")
    saved.docs.count()
    append_timing(spark, f"{out_dir}/timings", "title_index_build", watch.elapsed_ms(), run_day(day), VERSION)
    return postings_view(saved)


TITLE_INDEX_SQL = rf"""
WITH tok AS ({TITLE_TOKENS_SQL}),
dl AS (SELECT page_id, count(*) AS dl FROM tok GROUP BY page_id)
SELECT term, tok.page_id, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(dl.dl) AS INTEGER) AS dl,
       list_sort(list(CAST(pos AS INTEGER))) AS positions
FROM tok JOIN dl USING (page_id)
GROUP BY term, tok.page_id
"""


def index_save_reload(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Save the title index sorted by term, load it back and answer a term search from the
    loaded tables only."""
    out_dir = out_dir or work_dir(spark, "index_save_reload")
    save_index(title_index(spark, base_dir), f"{out_dir}/index")
    loaded = load_index(spark, f"{out_dir}/index")
    return hits_view(term_search(loaded, term, k))


# ---------------------------------------------------------------- searches


def search_title_term_bm25(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM, k: int = 10) -> DataFrame:
    """Top ``k`` titles holding ``term`` (lower-cased, not split), ranked by BM25."""
    return hits_view(term_search(title_index(spark, base_dir), term, k))


def search_title_term_tfidf(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM, k: int = 10) -> DataFrame:
    """Top ``k`` titles holding ``term``, ranked by classic TF-IDF similarity."""
    return hits_view(term_search(title_index(spark, base_dir), term, k, model="tfidf"))


def search_title_prefix(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX, k: int = 10) -> DataFrame:
    """The ``k`` lowest-id titles with a term starting with ``prefix``; each scores 1.0."""
    return hits_view(prefix_search(title_index(spark, base_dir), prefix, k))


def search_title_fuzzy(spark: SparkSession, base_dir: str, text: str = DEFAULT_FUZZY, max_edits: int = 1, k: int = 10) -> DataFrame:
    """Top ``k`` titles with a term within ``max_edits`` edits of ``text``."""
    return hits_view(fuzzy_search(title_index(spark, base_dir), text, max_edits, k))


def search_title_phrase(spark: SparkSession, base_dir: str, phrase: str = DEFAULT_PHRASE, k: int = 10) -> DataFrame:
    """Top ``k`` titles holding the phrase's words adjacent and in order."""
    return hits_view(phrase_search(title_index(spark, base_dir), phrase, k))


def search_title_all_terms(spark: SparkSession, base_dir: str, words=DEFAULT_ALL_TERMS, k: int = 10) -> DataFrame:
    """Titles holding every analysed word, ranked by summed BM25."""
    return hits_view(all_terms_search(title_index(spark, base_dir), words, k))


def search_title_any_term(spark: SparkSession, base_dir: str, words=DEFAULT_ANY_TERMS, k: int = 10) -> DataFrame:
    """Titles holding at least one analysed word, ranked by summed BM25 of the matches."""
    return hits_view(any_term_search(title_index(spark, base_dir), words, k))


def search_title_match_all(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every distinct title row matches (null and stop-word-only titles too); the ``k``
    lowest page ids are returned with score 1.0."""
    return hits_view(match_all(distinct_titles(spark, base_dir), "page_id", k))


def _bm25_sql(term: str) -> str:
    return rf"""
WITH p AS ({TITLE_INDEX_SQL}),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT page_id, dl FROM p)),
h AS (SELECT page_id, tf, dl FROM p WHERE term = lower('{term}')),
d AS (SELECT count(*) AS df FROM h),
s AS (
  SELECT page_id,
         ln(1 + (st.n - d.df + 0.5) / (d.df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / st.avgdl)) AS score
  FROM h, st, d
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, page_id) AS rank, page_id, score
FROM s QUALIFY rank <= 10
"""


SEARCH_TITLE_TERM_BM25_SQL = _bm25_sql(DEFAULT_TERM)

SEARCH_TITLE_TERM_TFIDF_SQL = rf"""
WITH p AS ({TITLE_INDEX_SQL}),
st AS (SELECT count(*) AS n FROM (SELECT DISTINCT page_id FROM p)),
h AS (SELECT page_id, tf, dl FROM p WHERE term = '{DEFAULT_TERM}'),
d AS (SELECT count(*) AS df FROM h),
s AS (SELECT page_id, sqrt(tf) * (1 + ln((st.n + 1) / (d.df + 1))) / sqrt(dl) AS score FROM h, st, d)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, page_id) AS rank, page_id, score
FROM s QUALIFY rank <= 10
"""

SEARCH_TITLE_PREFIX_SQL = rf"""
WITH p AS ({TITLE_INDEX_SQL}),
h AS (SELECT DISTINCT page_id FROM p WHERE starts_with(term, '{DEFAULT_PREFIX}'))
SELECT row_number() OVER (ORDER BY page_id) AS rank, page_id, 1.0::DOUBLE AS score
FROM h QUALIFY rank <= 10
"""

SEARCH_TITLE_MATCH_ALL_SQL = r"""
WITH d AS (SELECT DISTINCT page_id FROM titles)
SELECT row_number() OVER (ORDER BY page_id) AS rank, page_id, 1.0::DOUBLE AS score
FROM d QUALIFY rank <= 10
"""

SEARCH_TITLE_FUZZY_SQL = rf"""
WITH p AS ({TITLE_INDEX_SQL}),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT page_id, dl FROM p)),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
m AS (
  SELECT term, levenshtein(term, '{DEFAULT_FUZZY}') AS dist FROM df
  WHERE levenshtein(term, '{DEFAULT_FUZZY}') <= 1
),
s AS (
  SELECT p.page_id,
         max(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / st.avgdl))
             * (1 - m.dist / greatest(length('{DEFAULT_FUZZY}'), length(m.term)))) AS score
  FROM p JOIN m USING (term) JOIN df USING (term), st
  GROUP BY p.page_id
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, page_id) AS rank, page_id, score
FROM s QUALIFY rank <= 10
"""


def _boolean_sql(words, mode: str) -> str:
    terms = ", ".join(f"'{w}'" for w in words)
    having = f"HAVING count(*) = (SELECT count(DISTINCT t) FROM unnest([{terms}]) u(t) WHERE t NOT IN ({_STOP_SQL}))" if mode == "all" else ""
    return rf"""
WITH p AS ({TITLE_INDEX_SQL}),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT page_id, dl FROM p)),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT t AS term FROM unnest([{terms}]) u(t) WHERE t NOT IN ({_STOP_SQL})),
s AS (
  SELECT p.page_id,
         sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / st.avgdl))) AS score
  FROM p JOIN q USING (term) JOIN df USING (term), st
  GROUP BY p.page_id {having}
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, page_id) AS rank, page_id, score
FROM s QUALIFY rank <= 10
"""


SEARCH_TITLE_ALL_TERMS_SQL = _boolean_sql(DEFAULT_ALL_TERMS, "all")
SEARCH_TITLE_ANY_TERM_SQL = _boolean_sql(DEFAULT_ANY_TERMS, "any")


def _phrase_sql(words) -> str:
    # Slots of a phrase made of non-stop words only: consecutive offsets 0..n-1.
    slots = " UNION ALL ".join(f"SELECT {i} AS slot, '{w}' AS term" for i, w in enumerate(words))
    n = len(words)
    return rf"""
WITH p AS ({TITLE_INDEX_SQL}),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT page_id, dl FROM p)),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
sl AS ({slots}),
idf AS (SELECT sum(ln(1 + (st.n - coalesce(df.df, 0) + 0.5) / (coalesce(df.df, 0) + 0.5))) AS idf
        FROM sl LEFT JOIN df USING (term), st),
occ AS (SELECT p.page_id, sl.slot, unnest(p.positions) - sl.slot AS start FROM p JOIN sl USING (term)),
m AS (SELECT page_id, start FROM occ GROUP BY page_id, start HAVING count(DISTINCT slot) = {n}),
tf AS (SELECT page_id, count(*) AS tf FROM m GROUP BY page_id),
s AS (
  SELECT tf.page_id, idf.idf * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * d.dl / st.avgdl)) AS score
  FROM tf JOIN (SELECT DISTINCT page_id, dl FROM p) d USING (page_id), idf, st
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, page_id) AS rank, page_id, score
FROM s QUALIFY rank <= 10
"""


SEARCH_TITLE_PHRASE_SQL = _phrase_sql(DEFAULT_PHRASE.split())
INDEX_SAVE_RELOAD_SQL = SEARCH_TITLE_TERM_BM25_SQL


def title_index_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term and collection statistics of the title index: per term its document and
    collection frequency, with the document count and average length on every row."""
    index = build_index(title_documents(spark, base_dir), "page_id", "clean_title", positions=False)
    terms = index.terms.select("_blk", "term", F.col("df").cast("long"), "cf")
    return index.with_stats(terms).select(
        "term", "df", "cf", F.col("n_docs").cast("long").alias("n_docs"), F.col("avgdl").cast("double")
    )


TITLE_INDEX_STATS_SQL = rf"""
WITH p AS ({TITLE_INDEX_SQL}),
st AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM (SELECT DISTINCT page_id, dl FROM p))
SELECT term, count(*) AS df, sum(tf) AS cf, st.n_docs, st.avgdl FROM p, st GROUP BY term, st.n_docs, st.avgdl
"""


def title_search_samples(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """One term, prefix, fuzzy, phrase, AND and OR search with the default queries, side by side,
    all answered from one saved index."""
    folder = work_dir(spark, "title_search_samples")
    save_index(title_index(spark, base_dir), folder)
    index = load_index(spark, folder)
    searches = {
        "term": term_search(index, DEFAULT_TERM, k),
        "prefix": prefix_search(index, DEFAULT_PREFIX, k),
        "fuzzy": fuzzy_search(index, DEFAULT_FUZZY, 1, k),
        "phrase": phrase_search(index, DEFAULT_PHRASE, k),
        "all": all_terms_search(index, DEFAULT_ALL_TERMS, k),
        "any": any_term_search(index, DEFAULT_ANY_TERMS, k),
    }
    named = [hits_view(hits).select(F.lit(name).alias("search"), "*") for name, hits in searches.items()]
    return reduce(DataFrame.unionByName, named)


TITLE_SEARCH_SAMPLES_SQL = " UNION ALL ".join(f"SELECT '{name}' AS search, * FROM ({sql})" for name, sql in (
    ("term", SEARCH_TITLE_TERM_BM25_SQL),
    ("prefix", SEARCH_TITLE_PREFIX_SQL),
    ("fuzzy", SEARCH_TITLE_FUZZY_SQL),
    ("phrase", SEARCH_TITLE_PHRASE_SQL),
    ("all", SEARCH_TITLE_ALL_TERMS_SQL),
    ("any", SEARCH_TITLE_ANY_TERM_SQL),
))


def title_refinding(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """How well title search finds what it should: every title's rank when searched for by all of its own terms."""
    terms = F.transform(positioned_terms("clean_title"), lambda x: x["term"])
    found = refind(title_documents(spark, base_dir).select(F.col("page_id").alias("doc"), terms.alias("terms")))
    return found.select(F.col("doc").alias("page_id"), "n_hits", "rank", (F.col("rank") <= top).alias("in_top10"))


TITLE_REFINDING_SQL = rf"""
WITH tok AS ({TITLE_TOKENS_SQL}),
d AS (SELECT page_id, count(*) AS dl, count(DISTINCT term) AS n_terms FROM tok GROUP BY 1),
p AS (SELECT page_id, term, count(*) AS tf FROM tok GROUP BY 1, 2),
f AS (SELECT term, ln(1 + ((SELECT count(*) FROM d) - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM p GROUP BY 1),
w AS (SELECT page_id, term, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avg(dl) FROM d))) AS w FROM p JOIN d USING (page_id) JOIN f USING (term)),
h AS (SELECT q.page_id AS wanted, w.page_id, round(sum(w), 6) AS score FROM p q JOIN w USING (term) JOIN d ON d.page_id = q.page_id GROUP BY 1, 2, d.n_terms HAVING count(*) = d.n_terms),
r AS (SELECT wanted, page_id, count(*) OVER (PARTITION BY wanted) AS n_hits, row_number() OVER (PARTITION BY wanted ORDER BY score DESC, page_id) AS rank FROM h)
SELECT page_id, n_hits, rank, rank <= 10 AS in_top10 FROM r WHERE wanted = page_id
"""
