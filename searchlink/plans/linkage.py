"""Record linkage between the gazetteer (``places``) and labour petitions
(``visa_petitions``), blocked deduplication of places and employers, and related reports.

Match terms of a name are its single-space-separated pieces stripped to ASCII letters and
digits, lower-cased and kept when four or more characters long. Indexed fields are analysed
into lower-cased runs of Unicode letters and digits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import ENGLISH_STOP_WORDS, UNICODE_TOKEN, link_terms, positioned_terms, token_array
from ..operators.index import TextIndex, block_key, build_index, query_term_postings
from ..operators.linkage import (
    answer_term_sets,
    answer_weighted,
    expand_multiplicity,
    first_docs_per_block,
    hit_names,
    keyed_terms,
)
from ..operators.search import deletion_variants, boolean_batch
from ..operators.topk import by_score, check_k, top_k
from ..sources.tables import Stopwatch, VERSION, append_run, append_timing, read_runs, read_table, stored, text_partitions, work_dir

# Default parameters of the registered jobs.
DEFAULT_EMPLOYER_WORDS = ("technologies", "llc")
DEFAULT_FACET_TERM = "lake"
RUN_DAY = "2016-12-01"


def places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places")


def petitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visa_petitions")


def place_link_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match terms of every place name, case and repeats kept; null names give null."""
    return places(spark, base_dir).select("geonameid", link_terms("name").alias("terms"))


PLACE_LINK_TERMS_SQL = r"""
SELECT geonameid,
       CASE WHEN name IS NULL THEN NULL ELSE
         list_filter(list_transform(string_split(name, ' '), lambda p: regexp_replace(p, '[^A-Za-z0-9]', '', 'g')),
                     lambda p: length(p) >= 4) END AS terms
FROM places
"""


# ---------------------------------------------------------------- city names to petitions


def city_index(spark: SparkSession, base_dir: str) -> tuple[TextIndex, DataFrame]:
    """Index of employer cities: every petition row is a document, held as distinct city
    values with their row counts; also returns ``(doc, n)`` for every value, null included."""
    counts = petitions(spark, base_dir).groupBy(F.col("lca_case_employer_city").alias("doc")).agg(
        F.count(F.lit(1)).alias("n")
    )
    index = build_index(counts, "doc", "doc", pattern=UNICODE_TOKEN, stop_words=None, positions=False, multiplicity="n")
    return index, counts


def visa_top5_rows(spark: SparkSession, base_dir: str, k: int = 5, broadcast_queries: bool = False) -> DataFrame:
    """For every place with a name: its ``k`` best petition rows by AND-linkage.

    Columns ``geonameid, name, rank, employer_city, score, is_fallback``; places without a
    hit keep one row with null rank, city and score.
    """
    index, counts = city_index(spark, base_dir)
    left = places(spark, base_dir).where(F.col("name").isNotNull()).select("geonameid", "name")
    pieces = link_terms("name", lower=True)
    left = left.withColumn("is_fallback", F.size(pieces) == 0)
    keyed, queries = keyed_terms(left, link_terms("name", lower=True, stop_words=ENGLISH_STOP_WORDS))
    hits = answer_term_sets(index, queries, k, "all", broadcast_queries=broadcast_queries)
    hits = expand_multiplicity(hits.join(counts, "doc"), k, ["_blk", "qkey"])
    first = first_docs_per_block(counts, "doc", k, extra=("n",))
    first = expand_multiplicity(first, k, ["_blk"]).orderBy("rank").collect()
    # The fallback is the same k rows for every name without a long word (k <= 100), so they
    # travel as a literal array instead of through a join.
    fb_type = "array<struct<rank:bigint,doc:string,score:double>>"
    fb = F.array(*[
        F.struct(F.lit(r["rank"]).cast("long").alias("rank"), F.lit(r["doc"]).cast("string").alias("doc"), F.lit(1.0).alias("score"))
        for r in first
    ]).cast(fb_type) if first else F.array().cast(fb_type)
    matched = keyed.where(~F.col("is_fallback")).join(hits.select("_blk", "qkey", "rank", "doc", "score"), ["_blk", "qkey"], "left")
    fallback = keyed.where(F.col("is_fallback")).select("*", F.explode_outer(fb).alias("_f")).select(
        *keyed.columns, "_f.rank", "_f.doc", "_f.score"
    )
    out = matched.unionByName(fallback)
    return out.select(
        "geonameid", "name", F.col("rank").cast("long"), F.col("doc").alias("employer_city"),
        F.col("score").cast("double"), "is_fallback",
    )


def visa_link_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best petitions per place name whose employer city holds all its long words."""
    return visa_top5_rows(spark, base_dir).drop("name")


def visa_link_broadcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """``visa_link_top5`` with the query side broadcast after a size check; same rows."""
    return visa_top5_rows(spark, base_dir, broadcast_queries=True).drop("name")


def linked_record(best: DataFrame, day: str) -> DataFrame:
    right = F.when(F.col("rank").isNull(), F.lit(None).cast("array<string>")).when(
        F.col("employer_city").isNull(), F.array().cast("array<string>")
    ).otherwise(F.array("employer_city"))
    return best.select("geonameid", F.col("name").alias("left"), right.alias("right"), F.lit(day).alias("day"))


def visa_city_linkage_result(spark: SparkSession, base_dir: str, day: str = RUN_DAY) -> DataFrame:
    rows = visa_top5_rows(spark, base_dir, k=1)
    return linked_record(rows, day)


def visa_city_linkage(spark: SparkSession, base_dir: str, day: str = RUN_DAY, out_dir: str | None = None) -> DataFrame:
    """Link each place name to the petition whose employer city best holds all its long
    words, keeping the first hit's city; append the result and one timing row under
    run-labelled paths, and return what was written."""
    out_dir = out_dir or work_dir(spark, "visa_city_linkage")
    watch = Stopwatch()
    result = visa_city_linkage_result(spark, base_dir, day)
    labels = {"job": "visa_city_linkage", "day": day, "version": VERSION}
    append_run(result.drop("day"), f"{out_dir}/results", labels)
    append_timing(spark, f"{out_dir}/timings", "visa_city_linkage", watch.elapsed_ms(), day)
    back = read_runs(spark, f"{out_dir}/results").where(
        (F.col("job") == "visa_city_linkage") & (F.col("day") == day)
    )
    return back.select("geonameid", "left", "right", "day")


def run_results_append(spark: SparkSession, base_dir: str, days=("2016-12-01", "2016-12-02"), out_dir: str | None = None) -> DataFrame:
    """Append the city linkage twice under run labels and read the folder back: one row per
    run label with its row count and matched count; neither run overwrites the other."""
    out_dir = out_dir or work_dir(spark, "run_results_append")
    for day in days:
        res = visa_city_linkage_result(spark, base_dir, day).drop("day")
        append_run(res, out_dir, {"job": "visa_city_linkage", "day": day, "version": VERSION})
    back = read_runs(spark, out_dir)
    return back.groupBy("job", "day", "version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("right").alias("n_matched")
    )


# ---------------------------------------------------------------- blocked deduplication of places


def place_dedup_hits(spark: SparkSession, base_dir: str, k: int = 10, include_self: bool = True) -> DataFrame:
    """``(geonameid, name, _blk, rank, match_id, score, is_fallback)`` for places with a name.

    Blocks are exact feature classes (null is one block). Hits share any long word of the
    name, scored by BM25 with per-block statistics; names without a long piece take the
    block's lowest ids. Without ``include_self`` the record itself is removed before the cut.
    """
    pl = places(spark, base_dir).select("geonameid", "name", "featureclass")
    kk = k if include_self else k + 1
    index = build_index(
        pl.where(F.col("name").isNotNull()), "geonameid", "name", pattern=UNICODE_TOKEN, stop_words=None,
        block="featureclass", positions=False,
    )
    left = pl.where(F.col("name").isNotNull()).withColumn("is_fallback", F.size(link_terms("name")) == 0)
    keyed, queries = keyed_terms(left, link_terms("name", lower=True, stop_words=ENGLISH_STOP_WORDS), "featureclass")
    hits = answer_term_sets(index, queries, kk, "any")
    first = first_docs_per_block(pl, "geonameid", kk, "featureclass").withColumn("score", F.lit(1.0))
    matched = keyed.where(~F.col("is_fallback")).join(hits.select("_blk", "qkey", "rank", "doc", "score"), ["_blk", "qkey"])
    fallback = keyed.where(F.col("is_fallback")).join(first.select("_blk", "rank", "doc", "score"), "_blk")
    out = matched.unionByName(fallback)
    if not include_self:
        out = out.where(F.col("doc") != F.col("geonameid"))
        w = Window.partitionBy("geonameid").orderBy("rank")
        out = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return out.select(
        "geonameid", "name", "_blk", F.col("rank").cast("long"), F.col("doc").alias("match_id"),
        F.col("score").cast("double"), "is_fallback",
    )


def place_dedup_pairs(spark: SparkSession, base_dir: str, include_self: bool = True) -> DataFrame:
    """Candidate duplicate pairs within each feature class as a ranked long table."""
    return place_dedup_hits(spark, base_dir, 10, include_self).select("geonameid", "rank", "match_id", "score", "is_fallback")


def place_blocked_dedup(spark: SparkSession, base_dir: str, day: str = RUN_DAY, out_dir: str | None = None) -> DataFrame:
    """For each place, the names of the best places of its feature class sharing any long
    word of its name; appended under a run-labelled path with one timing row."""
    out_dir = out_dir or work_dir(spark, "place_blocked_dedup")
    watch = Stopwatch()
    pl = places(spark, base_dir).select("geonameid", "name")
    hits = place_dedup_hits(spark, base_dir)
    named = hits.join(pl.select(F.col("geonameid").alias("match_id"), F.col("name").alias("match_name")), "match_id")
    lists = named.groupBy("geonameid").agg(hit_names(named, "rank", "match_name", "right"))
    result = pl.join(lists, "geonameid", "left").select(
        "geonameid", F.col("name").alias("left"),
        F.coalesce("right", F.array().cast("array<string>")).alias("right"), F.lit(day).alias("day"),
    )
    append_run(result.drop("day"), f"{out_dir}/results", {"job": "place_blocked_dedup", "day": day, "version": VERSION})
    append_timing(spark, f"{out_dir}/timings", "place_blocked_dedup", watch.elapsed_ms(), day)
    return read_runs(spark, f"{out_dir}/results").select("geonameid", "left", "right", "day")


# ---------------------------------------------------------------- employers


def employer_name_dedup(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Candidate duplicate employer names within each state: other names of the state sharing
    any long word, by BM25 with per-state statistics."""
    rec = petitions(spark, base_dir).select(
        F.col("lca_case_employer_state").alias("employer_state"), F.col("lca_case_employer_name").alias("employer_name")
    ).where(F.col("employer_name").isNotNull()).distinct()
    index = build_index(rec, "employer_name", "employer_name", pattern=UNICODE_TOKEN, stop_words=None,
                        block="employer_state", positions=False)
    keyed, queries = keyed_terms(rec, link_terms("employer_name", lower=True), "employer_state")
    hits = answer_term_sets(index, queries, k + 1, "any")
    out = keyed.join(hits, ["_blk", "qkey"]).where(F.col("doc") != F.col("employer_name"))
    w = Window.partitionBy("_blk", "employer_name").orderBy("rank")
    out = out.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return out.select("employer_state", "employer_name", "rank", F.col("doc").alias("match_name"), "score")


def search_visa_employer(spark: SparkSession, base_dir: str, words=DEFAULT_EMPLOYER_WORDS, k: int = 10) -> DataFrame:
    """The ``k`` best distinct employer names holding every query word, by BM25 over the
    distinct names, with the number of petitions carrying each name."""
    check_k(k)
    counts = petitions(spark, base_dir).where(F.col("lca_case_employer_name").isNotNull()).groupBy(
        F.col("lca_case_employer_name").alias("employer_name")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    index = build_index(counts, "employer_name", "employer_name", pattern=UNICODE_TOKEN, positions=False)
    req = spark.createDataFrame([(0, " ".join(words))], "qkey long, text string")
    hits = boolean_batch(index, req, k, "all", pattern=UNICODE_TOKEN)
    return hits.join(counts, hits.doc == counts.employer_name).select(
        "rank", "employer_name", "n_rows", "score"
    )


def visa_field_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of three petition fields with stored values: one row per (field, term, value)
    with the term's frequency in the value and the number of rows carrying the value."""
    p = petitions(spark, base_dir)
    fields = ["lca_case_employer_name", "lca_case_employer_city", "lca_case_job_title"]
    long = p.unpivot([], fields, "field", "value").where(F.col("value").isNotNull())
    vals = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    toks = vals.select("field", "value", "n_rows", F.explode(token_array("value", UNICODE_TOKEN)).alias("term"))
    stops = F.array(*[F.lit(w) for w in ENGLISH_STOP_WORDS])
    toks = toks.where(~F.array_contains(stops, F.col("term")))
    return toks.groupBy("field", "term", "value").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.first("n_rows").alias("n_rows")
    )


#: Searchable petition fields and the words that each must hold by default.
PETITION_FIELDS = {"employer_name": "lca_case_employer_name", "employer_city": "lca_case_employer_city", "job_title": "lca_case_job_title"}
DEFAULT_FIELD_WORDS = {"employer_name": ("technologies",), "employer_city": ("port", "alderwick"), "job_title": ("engineer",)}


def visa_fielded_search(spark: SparkSession, base_dir: str, words: Mapping[str, Iterable[str]] = DEFAULT_FIELD_WORDS, k: int = 10) -> DataFrame:
    """The ``k`` best distinct petitions that hold all ``words`` of every named field in that field.

    One index holds all fields, each a block of its own with its own statistics."""
    check_k(k)
    triples = petitions(spark, base_dir).groupBy(*(F.col(c).alias(n) for n, c in PETITION_FIELDS.items())).agg(F.count(F.lit(1)).alias("n_rows"))
    fields = F.explode(F.array(*(F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in PETITION_FIELDS)))
    values = triples.select(F.struct(*triples.columns).alias("doc"), fields.alias("f")).select("doc", "f.field", "f.value")
    index = build_index(values, "doc", "value", pattern=UNICODE_TOKEN, block="field", positions=False)
    asked = spark.createDataFrame([(f, " ".join(w)) for f, w in words.items()], "field string, text string")
    terms = asked.select(block_key("field").alias("_blk"), F.explode(positioned_terms("text", UNICODE_TOKEN)).alias("x")).select("_blk", "x.term").distinct()
    held = query_term_postings(index, terms).groupBy("doc").agg(F.sum("w").alias("score"), F.count(F.lit(1)).alias("held"))
    hits = held.where(F.col("held") == terms.select(F.count(F.lit(1))).scalar())
    return top_k(hits, by_score(), k).select("rank", "doc.*", "score")


def _field_hits_sql(field: str, terms: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{t}'" for t in terms)
    return rf"""
SELECT id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
FROM (SELECT id, term, count(*) AS tf FROM t WHERE field = '{field}' AND term IN ({listed}) GROUP BY id, term)
JOIN (SELECT term, count(DISTINCT id) AS df FROM t WHERE field = '{field}' GROUP BY term) USING (term)
JOIN (SELECT id, count(*) AS dl FROM t WHERE field = '{field}' GROUP BY id) USING (id),
(SELECT count(DISTINCT id) AS n, count(*) / count(DISTINCT id) AS avgdl FROM t WHERE field = '{field}')
GROUP BY id HAVING count(*) = {len(terms)}"""


VISA_FIELDED_SEARCH_SQL = rf"""
WITH d AS (
  SELECT *, row_number() OVER () AS id FROM (
    SELECT lca_case_employer_name AS employer_name, lca_case_employer_city AS employer_city, lca_case_job_title AS job_title, count(*) AS n_rows
    FROM visa_petitions GROUP BY 1, 2, 3)),
v AS ({" UNION ALL ".join(f"SELECT id, '{f}' AS field, unnest(regexp_extract_all(lower({f}), '[{chr(92)}p{{L}}{chr(92)}p{{N}}]+')) AS term FROM d" for f in PETITION_FIELDS)}),
t AS (SELECT * FROM v WHERE term NOT IN ({", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS)})),
h AS (SELECT id, sum(score) AS score FROM ({" UNION ALL ".join(_field_hits_sql(f, w) for f, w in DEFAULT_FIELD_WORDS.items())})
      GROUP BY id HAVING count(*) = {len(DEFAULT_FIELD_WORDS)})
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, employer_name, employer_city, job_title) AS rank,
       employer_name, employer_city, job_title, n_rows, score
FROM h JOIN d USING (id) QUALIFY rank <= 10
"""


def top_employer_cities(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent raw employer city values, null being a value of its own."""
    g = petitions(spark, base_dir).groupBy(F.col("lca_case_employer_city").alias("employer_city")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return top_k(g, [F.col("n_rows").desc(), F.col("employer_city").asc_nulls_last()], n).select(
        "rank", "employer_city", "n_rows"
    )


TOP_EMPLOYER_CITIES_SQL = r"""
WITH g AS (SELECT lca_case_employer_city AS employer_city, count(*) AS n_rows FROM visa_petitions GROUP BY 1)
SELECT row_number() OVER (ORDER BY n_rows DESC, employer_city ASC NULLS LAST) AS rank, employer_city, n_rows
FROM g QUALIFY rank <= 10
"""

VISA_FIELD_INDEX_SQL = r"""
WITH l AS (
  SELECT 'lca_case_employer_name' AS field, lca_case_employer_name AS value FROM visa_petitions
  UNION ALL SELECT 'lca_case_employer_city', lca_case_employer_city FROM visa_petitions
  UNION ALL SELECT 'lca_case_job_title', lca_case_job_title FROM visa_petitions
), v AS (SELECT field, value, count(*) AS n_rows FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT field, value, n_rows, unnest(regexp_extract_all(lower(value), '[\p{L}\p{N}]+')) AS term FROM v)
SELECT field, term, value, CAST(count(*) AS INTEGER) AS tf, any_value(n_rows) AS n_rows
FROM t WHERE term NOT IN ('a','an','and','are','as','at','be','but','by','for','if','in','into','is','it','no','not',
  'of','on','or','such','that','the','their','then','there','these','they','this','to','was','will','with')
GROUP BY field, term, value
"""


# ---------------------------------------------------------------- petitions blocked by state


def places_by_state(spark: SparkSession, base_dir: str) -> TextIndex:
    """Index of place names with statistics of their own for every state."""
    named = places(spark, base_dir).where(F.col("name").isNotNull())
    return build_index(named, "geonameid", "name", pattern=UNICODE_TOKEN, stop_words=None, block="admin1code", positions=False)


def visa_link_blocked_by_state_rows(
    spark: SparkSession, base_dir: str, k: int = 5, pairs: DataFrame | None = None, postings: DataFrame | None = None
) -> DataFrame:
    """Best places of the petition's state holding every long word of its employer city.

    ``pairs`` are the ``(employer_city, employer_state)`` values to link (by default every
    distinct non-null pair of the petitions). ``postings`` are the stored weighted postings of
    :func:`places_by_state`, for callers that link several times.
    """
    if pairs is None:
        pairs = petitions(spark, base_dir).select(
            F.col("lca_case_employer_city").alias("employer_city"), F.col("lca_case_employer_state").alias("employer_state")
        ).where(F.col("employer_city").isNotNull() & F.col("employer_state").isNotNull()).distinct()
    keyed, queries = keyed_terms(pairs, link_terms("employer_city", lower=True), "employer_state")
    if postings is None:
        hits = answer_term_sets(places_by_state(spark, base_dir), queries, k, "all")
    else:
        hits = answer_weighted(postings, queries, k, "all")
    return keyed.join(hits, ["_blk", "qkey"], "left").select(
        "employer_city", "employer_state", F.col("rank").cast("long"), F.col("doc").alias("geonameid"),
        F.col("score").cast("double"),
    )


def visa_link_blocked_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct employer city and state linked to the five best places of that state."""
    return visa_link_blocked_by_state_rows(spark, base_dir)


# ---------------------------------------------------------------- fuzzy linkage


def fuzzy_visa_city_linkage(spark: SparkSession, base_dir: str, k: int = 5, max_edits: int = 1) -> DataFrame:
    """Link misspelled employer cities to places: every long word of the city must be within
    one edit of some word of the place's ASCII name.

    Term-level matches come from a deletion-variant equi-join verified with
    ``levenshtein``; they are expanded through the name postings into fuzzy postings
    ``(left term, place, similarity)`` and ranked with the AND matcher (rarest term first).
    """
    cities = petitions(spark, base_dir).select(F.lower(F.trim("lca_case_employer_city")).alias("employer_city")).where(
        F.col("employer_city").isNotNull() & (F.length("employer_city") > 0)
    ).distinct()
    keyed, queries = keyed_terms(cities, link_terms("employer_city", lower=True))
    # Matches are small when shuffled and would be merged into few tasks, but take much memory while they are grouped.
    n = text_partitions(spark, base_dir, "places")
    name_post = places(spark, base_dir).where(F.col("asciiname").isNotNull()).select(
        "geonameid", F.explode(F.array_distinct(token_array("asciiname", UNICODE_TOKEN))).alias("nterm")
    )
    lterms = queries.select(F.col("term").alias("lterm")).distinct()
    nterms = name_post.select("nterm").distinct()
    lv = lterms.select("lterm", F.explode(deletion_variants(F.col("lterm"), max_edits)).alias("v"))
    nv = nterms.select("nterm", F.explode(deletion_variants(F.col("nterm"), max_edits)).alias("v"))
    tpairs = (
        lv.join(nv, "v").select("lterm", "nterm").distinct()
        .withColumn("dist", F.levenshtein("lterm", "nterm", max_edits))
        .where(F.col("dist") >= 0)
        .withColumn("sim", F.lit(1.0) - F.col("dist") / F.greatest(F.length("lterm"), F.length("nterm")))
    )
    matches = tpairs.join(name_post, "nterm").select("lterm", "geonameid", "sim").repartition(n, "lterm", "geonameid")
    fpost = stored(matches.groupBy("lterm", "geonameid").agg(F.max("sim").alias("w")), "fuzzy-matches")
    dfs = fpost.groupBy("lterm").agg(F.count(F.lit(1)).alias("df"))
    wpost = fpost.join(dfs, "lterm").select(
        F.lit("").alias("_blk"), F.col("geonameid").alias("doc"), F.col("lterm").alias("term"), "df", "w"
    )
    hits = answer_weighted(stored(wpost, "fuzzy-postings"), queries, k, "all")
    return keyed.join(hits, ["_blk", "qkey"]).select(
        "employer_city", "rank", F.col("doc").alias("geonameid"), F.col("score").cast("double")
    )


# ---------------------------------------------------------------- geocoding and quality


def normalized_city(c) -> F.Column:
    return F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))


def visa_city_geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geocode each distinct employer city and state to the most populous populated place
    of that state with the same ASCII name (ties by lowest id)."""
    keys = petitions(spark, base_dir).select(
        normalized_city("lca_case_employer_city").alias("employer_city"),
        F.upper(F.trim("lca_case_employer_state")).alias("employer_state"),
    ).where(F.col("employer_city").isNotNull() & (F.length("employer_city") > 0) & F.col("employer_state").isNotNull())
    counted = keys.groupBy("employer_city", "employer_state").agg(F.count(F.lit(1)).alias("n_rows"))
    cand = places(spark, base_dir).where(F.col("featureclass") == "P").select(
        F.upper("asciiname").alias("employer_city"), F.col("admin1code").alias("employer_state"),
        "geonameid", "latitude", "longitude", "population",
    )
    best = cand.groupBy("employer_city", "employer_state").agg(
        F.max_by(F.struct("geonameid", "latitude", "longitude"),
                 F.struct(F.col("population"), -F.col("geonameid"))).alias("b")
    )
    return counted.join(best, ["employer_city", "employer_state"], "left").select(
        "employer_city", "employer_state", "n_rows",
        F.col("b.geonameid").alias("geonameid"), F.col("b.latitude").alias("latitude"), F.col("b.longitude").alias("longitude"),
    )


VISA_CITY_GEOCODE_SQL = r"""
WITH k AS (
  SELECT upper(regexp_replace(trim(lca_case_employer_city), '\s+', ' ', 'g')) AS employer_city,
         upper(trim(lca_case_employer_state)) AS employer_state
  FROM visa_petitions
), c AS (
  SELECT employer_city, employer_state, count(*) AS n_rows FROM k
  WHERE employer_city IS NOT NULL AND length(employer_city) > 0 AND employer_state IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT upper(asciiname) AS employer_city, admin1code AS employer_state, geonameid, latitude, longitude,
         row_number() OVER (PARTITION BY upper(asciiname), admin1code ORDER BY population DESC, geonameid) AS rn
  FROM places WHERE featureclass = 'P'
)
SELECT c.employer_city, c.employer_state, c.n_rows, p.geonameid, p.latitude, p.longitude
FROM c LEFT JOIN p ON p.employer_city = c.employer_city AND p.employer_state = c.employer_state AND p.rn = 1
"""


def visa_link_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of the all-long-words rule with reviewed labels: confusion counts,
    unjoined labels, precision and recall."""
    labels = read_table(spark, base_dir, "match_labels").select("label_id", "left_name", "geonameid", "is_match")
    pl = places(spark, base_dir).select("geonameid", "name").withColumn("_in", F.lit(True))
    j = labels.join(pl, "geonameid", "left")
    terms = F.array_distinct(link_terms("left_name", lower=True))
    toks = token_array("name", UNICODE_TOKEN)
    pred = (
        F.col("left_name").isNotNull() & F.col("name").isNotNull() & (F.size(terms) > 0)
        & F.forall(terms, lambda t: F.array_contains(toks, t))
    )
    j = j.withColumn("pred", F.coalesce(pred, F.lit(False)))
    joined = F.col("_in").isNotNull()
    agg = j.agg(
        F.sum(F.when(joined & F.col("pred") & (F.col("is_match") == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(joined & F.col("pred") & (F.col("is_match") != 1), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(joined & ~F.col("pred") & (F.col("is_match") == 1), 1).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(joined & ~F.col("pred") & (F.col("is_match") != 1), 1).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(~joined, 1).otherwise(0)).cast("long").alias("unjoined"),
    )
    return agg.select(
        "tp", "fp", "fn", "tn", "unjoined",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def facet_featureclass_for_term(spark: SparkSession, base_dir: str, term: str = DEFAULT_FACET_TERM, n: int = 10) -> DataFrame:
    """Feature-class facet counts over all places whose name holds ``term`` (``*:*`` matches
    every place); the ``n`` largest, ties by value."""
    check_k(n)
    pl = places(spark, base_dir)
    if term != "*:*":
        pl = pl.where(F.array_contains(token_array("name", UNICODE_TOKEN), F.lower(F.lit(term))))
    g = pl.where(F.col("featureclass").isNotNull()).groupBy("featureclass").agg(F.count(F.lit(1)).alias("n_rows"))
    return top_k(g, [F.col("n_rows").desc(), F.col("featureclass").asc()], n).select("rank", "featureclass", "n_rows")


FACET_FEATURECLASS_FOR_TERM_SQL = rf"""
WITH m AS (SELECT featureclass FROM places
           WHERE list_contains(regexp_extract_all(lower(name), '[\p{{L}}\p{{N}}]+'), '{DEFAULT_FACET_TERM}')
             AND featureclass IS NOT NULL),
g AS (SELECT featureclass, count(*) AS n_rows FROM m GROUP BY 1)
SELECT row_number() OVER (ORDER BY n_rows DESC, featureclass) AS rank, featureclass, n_rows FROM g QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- petition validation


def validated_petitions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(validated, quarantined)``: one current row per case number; rows without a usable
    employer city are set aside with a reason."""
    p = petitions(spark, base_dir).distinct()
    cur = p.groupBy("lca_case_number").agg(
        # City and state break ties between filings of the same time and status.
        F.max(F.struct("lca_case_submit", "lca_case_status", "lca_case_employer_city", "lca_case_employer_state")).alias("c"),
        F.count(F.lit(1)).alias("n_filings"),
    )
    rows = cur.select(
        "lca_case_number",
        F.upper(F.trim("c.lca_case_status")).alias("status"),
        F.col("c.lca_case_submit").alias("submitted"),
        normalized_city("c.lca_case_employer_city").alias("employer_city"),
        F.col("c.lca_case_employer_state").alias("employer_state"),
        "n_filings",
    )
    bad = F.col("employer_city").isNull() | (F.length("employer_city") == 0)
    quarantined = rows.where(bad).withColumn(
        "reason", F.when(F.col("employer_city").isNull(), "employer city is null").otherwise("employer city is blank")
    )
    return rows.where(~bad), quarantined


def visa_petitions_validated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate petitions to one current row per case, writing the
    validated table and the quarantined cases with their reason."""
    out_dir = out_dir or work_dir(spark, "visa_petitions_validated")
    good, bad = validated_petitions(spark, base_dir)
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    good.write.mode("errorifexists").parquet(f"{out_dir}/validated")
    return spark.read.parquet(f"{out_dir}/validated")


VISA_PETITIONS_VALIDATED_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM visa_petitions),
c AS (
  SELECT lca_case_number, lca_case_status AS st, lca_case_submit AS submitted, lca_case_employer_city AS city,
         lca_case_employer_state AS employer_state, count(*) OVER (PARTITION BY lca_case_number) AS n_filings
  FROM d
  QUALIFY row_number() OVER (
    PARTITION BY lca_case_number
    ORDER BY lca_case_submit DESC NULLS LAST, lca_case_status DESC NULLS LAST,
             lca_case_employer_city DESC NULLS LAST, lca_case_employer_state DESC NULLS LAST
  ) = 1
)
SELECT lca_case_number, upper(trim(st)) AS status, submitted,
       upper(regexp_replace(trim(city), '\s+', ' ', 'g')) AS employer_city, employer_state, n_filings
FROM c WHERE city IS NOT NULL AND length(upper(regexp_replace(trim(city), '\s+', ' ', 'g'))) > 0
"""


# ---------------------------------------------------------------- brute-force SQL for cross-checks

_STOPS = ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS)
_PIECES = "list_filter(list_transform(string_split({c}, ' '), lambda p: lower(regexp_replace(p, '[^A-Za-z0-9]', '', 'g'))), lambda p: length(p) >= 4)"
_TOKENS = r"regexp_extract_all(lower({c}), '[\p{{L}}\p{{N}}]+')"
_BM25 = "ln(1 + (st.n_docs - df.df + 0.5) / (df.df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / st.avgdl))"


def _visa_hits_sql(k: int) -> str:
    return rf"""
WITH c AS (SELECT lca_case_employer_city AS city, count(*) AS n FROM visa_petitions GROUP BY 1),
docs AS (SELECT city, n, {_TOKENS.format(c='city')} AS toks FROM c),
docs2 AS (SELECT city, n, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
st AS (SELECT sum(n) AS n_docs, sum(n * dl) / sum(n) AS avgdl FROM docs2),
post AS (SELECT city, n, dl, term, count(*) AS tf FROM (SELECT city, n, dl, unnest(toks) AS term FROM docs2) GROUP BY ALL),
df AS (SELECT term, sum(n) AS df FROM post GROUP BY term),
lt AS (SELECT geonameid, name, {_PIECES.format(c='name')} AS pieces FROM places WHERE name IS NOT NULL),
lt2 AS (SELECT geonameid, name, len(pieces) = 0 AS is_fallback,
               list_distinct(list_filter(pieces, lambda p: p NOT IN ({_STOPS}))) AS terms FROM lt),
q AS (SELECT geonameid, unnest(terms) AS term, len(terms) AS nt FROM lt2 WHERE len(terms) > 0),
sc AS (SELECT q.geonameid, post.city, post.n, sum({_BM25}) AS score, count(*) AS m, any_value(nt) AS nt
       FROM q JOIN post USING (term) JOIN df USING (term), st GROUP BY q.geonameid, post.city, post.n),
rows_ AS (SELECT geonameid, city, score FROM sc, range(sc.n) r(i) WHERE m = nt),
ranked AS (SELECT geonameid, city, score,
                  row_number() OVER (PARTITION BY geonameid ORDER BY round(score, 6) DESC, city ASC NULLS LAST) AS rank
           FROM rows_ QUALIFY rank <= {k}),
fb AS (SELECT city, row_number() OVER (ORDER BY city ASC NULLS LAST) AS rank FROM c, range(c.n) r(i) QUALIFY rank <= {k}),
allrows AS (
  SELECT r.geonameid, r.rank, r.city AS employer_city, r.score, false AS is_fallback FROM ranked r
  UNION ALL SELECT lt2.geonameid, fb.rank, fb.city, 1.0::DOUBLE, true FROM lt2, fb WHERE lt2.is_fallback
  UNION ALL SELECT geonameid, NULL, NULL, NULL, false FROM lt2
            WHERE NOT is_fallback AND geonameid NOT IN (SELECT geonameid FROM ranked)
)
"""


VISA_LINK_TOP5_SQL = _visa_hits_sql(5) + "SELECT geonameid, rank, employer_city, score, is_fallback FROM allrows"
VISA_LINK_BROADCAST_SQL = VISA_LINK_TOP5_SQL
VISA_CITY_LINKAGE_SQL = _visa_hits_sql(1) + f"""
SELECT a.geonameid, p.name AS "left",
       CASE WHEN a.rank IS NULL THEN NULL WHEN a.employer_city IS NULL THEN []::VARCHAR[] ELSE [a.employer_city] END AS "right",
       '{RUN_DAY}' AS day
FROM allrows a JOIN places p USING (geonameid)
"""
RUN_RESULTS_APPEND_SQL = _visa_hits_sql(1) + """
SELECT 'visa_city_linkage' AS job, d.day, '0.3.3' AS version, count(*) AS n_rows, count(a.rank) AS n_matched
FROM allrows a, (SELECT '2016-12-01' AS day UNION ALL SELECT '2016-12-02') d GROUP BY d.day
"""


def _dedup_sql(k: int, include_self: bool) -> str:
    self_filter = "" if include_self else "AND q.geonameid <> post.geonameid"
    fb_self = "" if include_self else "AND lt2.geonameid <> b.geonameid"
    return rf"""
WITH pl AS (SELECT geonameid, name, featureclass FROM places),
docs AS (SELECT geonameid, featureclass, {_TOKENS.format(c='name')} AS toks FROM pl WHERE name IS NOT NULL),
docs2 AS (SELECT geonameid, featureclass, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
st AS (SELECT featureclass, count(*) AS n_docs, avg(dl) AS avgdl FROM docs2 GROUP BY featureclass),
post AS (SELECT geonameid, featureclass, dl, term, count(*) AS tf
         FROM (SELECT geonameid, featureclass, dl, unnest(toks) AS term FROM docs2) GROUP BY ALL),
df AS (SELECT featureclass, term, count(*) AS df FROM post GROUP BY ALL),
lt AS (SELECT geonameid, name, featureclass, {_PIECES.format(c='name')} AS pieces FROM pl WHERE name IS NOT NULL),
lt2 AS (SELECT geonameid, featureclass, len(pieces) = 0 AS is_fallback,
               list_distinct(list_filter(pieces, lambda p: p NOT IN ({_STOPS}))) AS terms FROM lt),
q AS (SELECT geonameid, featureclass, unnest(terms) AS term FROM lt2 WHERE len(terms) > 0),
sc AS (SELECT q.geonameid, post.geonameid AS match_id, sum({_BM25}) AS score
       FROM q JOIN post ON post.term = q.term AND post.featureclass IS NOT DISTINCT FROM q.featureclass {self_filter}
       JOIN df ON df.term = q.term AND df.featureclass IS NOT DISTINCT FROM q.featureclass
       JOIN st ON st.featureclass IS NOT DISTINCT FROM q.featureclass
       GROUP BY q.geonameid, post.geonameid),
ranked AS (SELECT geonameid, match_id, score, false AS is_fallback,
                  row_number() OVER (PARTITION BY geonameid ORDER BY round(score, 6) DESC, match_id) AS rank
           FROM sc QUALIFY rank <= {k}),
fb AS (SELECT lt2.geonameid, b.geonameid AS match_id, 1.0::DOUBLE AS score, true AS is_fallback,
              row_number() OVER (PARTITION BY lt2.geonameid ORDER BY b.geonameid) AS rank
       FROM lt2 JOIN pl b ON b.featureclass IS NOT DISTINCT FROM lt2.featureclass {fb_self}
       WHERE lt2.is_fallback QUALIFY rank <= {k}),
hits AS (SELECT * FROM ranked UNION ALL SELECT * FROM fb)
"""


PLACE_DEDUP_PAIRS_SQL = _dedup_sql(10, True) + "SELECT geonameid, rank, match_id, score, is_fallback FROM hits"
PLACE_BLOCKED_DEDUP_SQL = _dedup_sql(10, True) + f"""
SELECT p.geonameid, p.name AS "left",
       coalesce((SELECT list(m.name ORDER BY h.rank) FILTER (WHERE m.name IS NOT NULL)
                 FROM hits h JOIN places m ON m.geonameid = h.match_id WHERE h.geonameid = p.geonameid), []::VARCHAR[]) AS "right",
       '{RUN_DAY}' AS day
FROM places p
"""

EMPLOYER_NAME_DEDUP_SQL = rf"""
WITH rec AS (SELECT DISTINCT lca_case_employer_state AS st_, lca_case_employer_name AS name
             FROM visa_petitions WHERE lca_case_employer_name IS NOT NULL),
docs AS (SELECT st_, name, {_TOKENS.format(c='name')} AS toks FROM rec),
docs2 AS (SELECT st_, name, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
st AS (SELECT st_, count(*) AS n_docs, avg(dl) AS avgdl FROM docs2 GROUP BY st_),
post AS (SELECT st_, name, dl, term, count(*) AS tf FROM (SELECT st_, name, dl, unnest(toks) AS term FROM docs2) GROUP BY ALL),
df AS (SELECT st_, term, count(*) AS df FROM post GROUP BY ALL),
q AS (SELECT st_, name, unnest(list_distinct({_PIECES.format(c='name')})) AS term FROM rec),
sc AS (SELECT q.st_, q.name, post.name AS match_name, sum({_BM25}) AS score
       FROM q JOIN post ON post.term = q.term AND post.st_ IS NOT DISTINCT FROM q.st_ AND post.name <> q.name
       JOIN df ON df.term = q.term AND df.st_ IS NOT DISTINCT FROM q.st_
       JOIN st ON st.st_ IS NOT DISTINCT FROM q.st_
       GROUP BY q.st_, q.name, post.name)
SELECT st_ AS employer_state, name AS employer_name,
       row_number() OVER (PARTITION BY st_, name ORDER BY round(score, 6) DESC, match_name) AS rank, match_name, score
FROM sc QUALIFY rank <= 10
"""

VISA_LINK_BLOCKED_BY_STATE_SQL = rf"""
WITH pairs AS (SELECT DISTINCT lca_case_employer_city AS city, lca_case_employer_state AS state FROM visa_petitions
               WHERE lca_case_employer_city IS NOT NULL AND lca_case_employer_state IS NOT NULL),
docs AS (SELECT geonameid, admin1code, {_TOKENS.format(c='name')} AS toks FROM places WHERE name IS NOT NULL),
docs2 AS (SELECT geonameid, admin1code, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
st AS (SELECT admin1code, count(*) AS n_docs, avg(dl) AS avgdl FROM docs2 GROUP BY 1),
post AS (SELECT geonameid, admin1code, dl, term, count(*) AS tf
         FROM (SELECT geonameid, admin1code, dl, unnest(toks) AS term FROM docs2) GROUP BY ALL),
df AS (SELECT admin1code, term, count(*) AS df FROM post GROUP BY ALL),
lt AS (SELECT city, state, list_distinct({_PIECES.format(c='city')}) AS terms FROM pairs),
q AS (SELECT city, state, unnest(terms) AS term, len(terms) AS nt FROM lt WHERE len(terms) > 0),
sc AS (SELECT q.city, q.state, post.geonameid, sum({_BM25}) AS score, count(*) AS m, any_value(nt) AS nt
       FROM q JOIN post ON post.term = q.term AND post.admin1code = q.state
       JOIN df ON df.term = q.term AND df.admin1code = q.state JOIN st ON st.admin1code = q.state
       GROUP BY q.city, q.state, post.geonameid),
ranked AS (SELECT city, state, row_number() OVER (PARTITION BY city, state ORDER BY round(score, 6) DESC, geonameid) AS rank,
                  geonameid, score FROM sc WHERE m = nt QUALIFY rank <= 5)
SELECT city AS employer_city, state AS employer_state, rank, geonameid, score FROM ranked
UNION ALL
SELECT p.city, p.state, NULL, NULL, NULL FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.city = p.city AND r.state = p.state)
"""

SEARCH_VISA_EMPLOYER_SQL = rf"""
WITH c AS (SELECT lca_case_employer_name AS name, count(*) AS n_rows FROM visa_petitions
           WHERE lca_case_employer_name IS NOT NULL GROUP BY 1),
docs AS (SELECT name, n_rows, list_filter({_TOKENS.format(c='name')}, lambda t: t NOT IN ({_STOPS})) AS toks FROM c),
docs2 AS (SELECT name, n_rows, toks, len(toks) AS dl FROM docs WHERE len(toks) > 0),
st AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM docs2),
post AS (SELECT name, n_rows, dl, term, count(*) AS tf FROM (SELECT name, n_rows, dl, unnest(toks) AS term FROM docs2) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM post GROUP BY term),
q AS (SELECT unnest({list(DEFAULT_EMPLOYER_WORDS)}) AS term),
sc AS (SELECT post.name, post.n_rows, sum({_BM25}) AS score, count(*) AS m
       FROM q JOIN post USING (term) JOIN df USING (term), st GROUP BY post.name, post.n_rows)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, name) AS rank, name AS employer_name, n_rows, score
FROM sc WHERE m = (SELECT count(*) FROM q) QUALIFY rank <= 10
"""

FUZZY_VISA_CITY_LINKAGE_SQL = r"""
WITH cities AS (SELECT DISTINCT lower(trim(lca_case_employer_city)) AS city FROM visa_petitions
                WHERE lca_case_employer_city IS NOT NULL AND length(trim(lca_case_employer_city)) > 0),
lt AS (SELECT city, list_distinct(list_filter(list_transform(string_split(city, ' '),
             lambda p: lower(regexp_replace(p, '[^A-Za-z0-9]', '', 'g'))), lambda p: length(p) >= 4)) AS terms FROM cities),
q AS (SELECT city, unnest(terms) AS lterm, len(terms) AS nt FROM lt WHERE len(terms) > 0),
np AS (SELECT DISTINCT geonameid, unnest(regexp_extract_all(lower(asciiname), '[\p{L}\p{N}]+')) AS nterm
       FROM places WHERE asciiname IS NOT NULL),
m AS (SELECT q.city, q.lterm, q.nt, np.geonameid,
             max(1 - levenshtein(q.lterm, np.nterm) / greatest(length(q.lterm), length(np.nterm))) AS sim
      FROM q JOIN np ON abs(length(q.lterm) - length(np.nterm)) <= 1 AND levenshtein(q.lterm, np.nterm) <= 1
      GROUP BY q.city, q.lterm, q.nt, np.geonameid),
sc AS (SELECT city, geonameid, sum(sim) AS score, count(*) AS k, any_value(nt) AS nt FROM m GROUP BY city, geonameid)
SELECT city AS employer_city, row_number() OVER (PARTITION BY city ORDER BY round(score, 6) DESC, geonameid) AS rank,
       geonameid, score
FROM sc WHERE k = nt QUALIFY rank <= 5
"""

VISA_LINK_QUALITY_SQL = rf"""
WITH j AS (
  SELECT l.label_id, l.is_match, p.geonameid IS NOT NULL AS joined,
         coalesce(l.left_name IS NOT NULL AND p.name IS NOT NULL AND len(list_distinct({_PIECES.format(c='l.left_name')})) > 0
           AND list_has_all({_TOKENS.format(c='p.name')}, list_distinct({_PIECES.format(c='l.left_name')})), false) AS pred
  FROM match_labels l LEFT JOIN places p ON p.geonameid = l.geonameid
), c AS (
  SELECT sum(CASE WHEN joined AND pred AND is_match = 1 THEN 1 ELSE 0 END)::BIGINT AS tp,
         sum(CASE WHEN joined AND pred AND is_match <> 1 THEN 1 ELSE 0 END)::BIGINT AS fp,
         sum(CASE WHEN joined AND NOT pred AND is_match = 1 THEN 1 ELSE 0 END)::BIGINT AS fn,
         sum(CASE WHEN joined AND NOT pred AND is_match <> 1 THEN 1 ELSE 0 END)::BIGINT AS tn,
         sum(CASE WHEN NOT joined THEN 1 ELSE 0 END)::BIGINT AS unjoined
  FROM j
)
SELECT tp, fp, fn, tn, unjoined,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""
