"""Term, prefix, fuzzy, phrase, Boolean and match-all search over a ``TextIndex``.

Each kind has a batch form that answers a whole table of requests ``(qkey, text)`` in one
plan and returns ``(qkey, doc, score, rank)`` with the ``k`` best hits per request; the
single-query forms are the batch forms applied to one request, so both always agree.

Term, prefix and fuzzy texts are lower-cased but not split; phrase and Boolean texts are
analysed like the indexed field. Ranking is by score rounded to six decimals descending, then
document key ascending; prefix and match-all hits score 1.0, so they come in key order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import bm25_idf, bm25_tf
from ..functions.text import ASCII_TOKEN, ENGLISH_STOP_WORDS, positioned_terms
from ..sources.tables import stored
from .index import TextIndex, weighted_postings
from .retrieval import match_terms
from .topk import by_score, check_k, top_k_per_group

RESULT_COLS = ["qkey", "doc", "score", "rank"]


def _requests(spark: SparkSession, text: str) -> DataFrame:
    return spark.createDataFrame([(0, text)], "qkey long, text string")


def analysed_words(spark: SparkSession, text: str, pattern: str = ASCII_TOKEN, stop_words=ENGLISH_STOP_WORDS) -> list[str]:
    """The terms of one text, as :func:`positioned_terms` finds them. A constant query needs no job."""
    row = spark.sql("SELECT :text AS text", args={"text": text}).select(positioned_terms("text", pattern, stop_words)["term"].alias("terms"))
    return row.first().terms


def _single(hits: DataFrame) -> DataFrame:
    return hits.select("rank", "doc", "score").orderBy("rank")


# ---------------------------------------------------------------- term


def term_batch(index: TextIndex, requests: DataFrame, k: int, model: str = "bm25") -> DataFrame:
    """Documents holding the lower-cased, unsplit request text as a term."""
    qt = requests.select(F.lit("").alias("_blk"), "qkey", F.lower("text").alias("term"))
    return match_terms(index, qt, k, "any", model, single_terms=True).select(*RESULT_COLS)


def term_search(index: TextIndex, term: str, k: int = 10, model: str = "bm25") -> DataFrame:
    check_k(k)
    held = index.restricted(F.col("term") == F.lower(F.lit(term)))
    return _single(term_batch(held, _requests(index.postings.sparkSession, term), k, model))


# ---------------------------------------------------------------- Boolean


def analysed_terms(requests: DataFrame, pattern: str = ASCII_TOKEN, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(_blk, qkey, term)``: distinct analysed terms of each request text."""
    return requests.select(
        F.lit("").alias("_blk"), "qkey", F.explode(positioned_terms("text", pattern, stop_words)).alias("x")
    ).select("_blk", "qkey", F.col("x.term").alias("term")).distinct()


def boolean_batch(
    index: TextIndex, requests: DataFrame, k: int, mode: str, pattern: str = ASCII_TOKEN,
    stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS, broadcast_queries: bool = False,
) -> DataFrame:
    """``mode="all"``: documents holding every analysed term; ``"any"``: at least one. The
    score sums BM25 over the distinct matched terms."""
    qt = analysed_terms(requests, pattern, stop_words)
    return match_terms(index, qt, k, mode, broadcast_queries=broadcast_queries).select(*RESULT_COLS)


def _words_search(index: TextIndex, words: Iterable[str], k: int, mode: str) -> DataFrame:
    check_k(k)
    spark, text = index.postings.sparkSession, " ".join(words)
    held = index.restricted(F.col("term").isin(analysed_words(spark, text)))
    return _single(boolean_batch(held, _requests(spark, text), k, mode, broadcast_queries=mode == "all"))


def all_terms_search(index: TextIndex, words: Iterable[str], k: int = 10) -> DataFrame:
    return _words_search(index, words, k, "all")


def any_term_search(index: TextIndex, words: Iterable[str], k: int = 10) -> DataFrame:
    return _words_search(index, words, k, "any")


# ---------------------------------------------------------------- prefix


def _prefixes(term: Column) -> Column:
    """Every non-empty prefix of ``term``, the term itself included."""
    return F.transform(F.sequence(F.lit(1), F.length(term)), lambda n: F.substring(term, 1, n))


def prefix_batch(index: TextIndex, requests: DataFrame, k: int) -> DataFrame:
    """Documents with a term starting with the lower-cased request text; each scores 1.0.

    Vocabulary terms are expanded to their prefixes and equi-joined with the requests. A
    document among the ``k`` lowest keys of the union of several posting lists is among the
    ``k`` lowest keys of its own list, so each matched term contributes at most ``k``
    candidates, however frequent it is.
    """
    q = requests.select("qkey", F.lower("text").alias("prefix")).where(F.length("prefix") > 0)
    expanded = index.vocabulary.select("_blk", "term", F.explode(_prefixes(F.col("term"))).alias("prefix"))
    matched = q.join(expanded, "prefix").select("qkey", "_blk", "term")
    post = index.postings_of(matched.select("_blk", "term").distinct()).select("_blk", "term", "doc")
    lowest = top_k_per_group(post, ["_blk", "term"], [F.col("doc").asc()], k, "term_rank").select("_blk", "term", "doc")
    hits = matched.join(lowest, ["_blk", "term"]).select("qkey", "doc").distinct().withColumn("score", F.lit(1.0))
    return top_k_per_group(hits, ["qkey"], [F.col("doc").asc()], k).select(*RESULT_COLS)


def prefix_search(index: TextIndex, prefix: str, k: int = 10) -> DataFrame:
    check_k(k)
    held = index.restricted(F.col("term").startswith(F.lower(F.lit(prefix))))
    return _single(prefix_batch(held, _requests(index.postings.sparkSession, prefix), k))


# ---------------------------------------------------------------- fuzzy


def deletion_variants(s: Column, max_deletions: int = 1) -> Column:
    """``s`` and every string obtained by deleting up to ``max_deletions`` characters."""
    out = F.array(s)
    for _ in range(max_deletions):
        out = F.array_distinct(
            F.flatten(
                F.transform(
                    out,
                    lambda v: F.array_union(
                        F.array(v),
                        F.when(
                            F.length(v) > 0,
                            F.transform(
                                F.sequence(F.lit(1), F.length(v)),
                                lambda i: F.concat(F.substring(v, 1, i - 1), F.substring(v, i + 1, 1 << 30)),
                            ),
                        ).otherwise(F.array().cast("array<string>")),
                    ),
                )
            )
        )
    return out


def fuzzy_batch(index: TextIndex, requests: DataFrame, k: int, max_edits: int = 1) -> DataFrame:
    """Documents with a term within ``max_edits`` Levenshtein edits of the lower-cased request.

    Requests and vocabulary meet through their deletion variants (two strings within ``d``
    edits share a string reachable by at most ``d`` deletions from each), and every pair is
    verified with ``levenshtein``. A document scores the maximum over its matched terms of
    ``bm25 * (1 - distance / max(len(query), len(term)))``. As that is a maximum, a document outside
    the ``k`` best of its best term is beaten by ``k`` others, so every term sends ``k`` documents at
    most to a request, however frequent it is.
    """
    q = requests.select("qkey", F.lower("text").alias("q")).where(F.length("q") > 0)
    qv = q.select("qkey", "q", F.explode(deletion_variants(F.col("q"), max_edits)).alias("v"))
    vv = index.vocabulary.select("_blk", "term", F.explode(deletion_variants(F.col("term"), max_edits)).alias("v"))
    # Spark takes exploded variants for as small as the texts they come from, and would broadcast them.
    pairs = (
        qv.hint("merge").join(vv, "v")
        .select("_blk", "qkey", "q", "term")
        .distinct()
        .withColumn("dist", F.levenshtein("q", "term", max_edits))
        .where(F.col("dist") >= 0)
        .withColumn("sim", F.lit(1.0) - F.col("dist") / F.greatest(F.length("q"), F.length("term")))
    )
    pairs = stored(pairs, "fuzzy-pairs")
    rel = index.postings_of(pairs.select("_blk", "term").distinct())
    wpost = weighted_postings(index, rel, index.document_frequencies(rel)).select("_blk", "term", "doc", "w")
    scored = pairs.select("_blk", "term", "sim").distinct().join(wpost, ["_blk", "term"]).withColumn("score", F.col("w") * F.col("sim"))
    best = top_k_per_group(scored, ["_blk", "term", "sim"], by_score(), k, "term_rank").select("_blk", "term", "sim", "doc", "score")
    hits = pairs.join(best, ["_blk", "term", "sim"]).groupBy("qkey", "doc").agg(F.max("score").alias("score"))
    return top_k_per_group(hits, ["qkey"], by_score(), k).select(*RESULT_COLS)


def fuzzy_search(index: TextIndex, text: str, max_edits: int = 1, k: int = 10) -> DataFrame:
    check_k(k)
    held = index.restricted(F.levenshtein(F.col("term"), F.lower(F.lit(text)), max_edits) >= 0)
    return _single(fuzzy_batch(held, _requests(index.postings.sparkSession, text), k, max_edits))


# ---------------------------------------------------------------- phrase


def phrase_slots(requests: DataFrame, pattern: str = ASCII_TOKEN, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(qkey, slot, term, offset)``: the non-stop tokens of each phrase at their positions
    relative to the first one; a removed stop word leaves a gap any token may fill."""
    t = requests.select("qkey", F.posexplode(positioned_terms("text", pattern, stop_words)).alias("slot", "x"))
    t = t.select("qkey", "slot", F.col("x.term").alias("term"), F.col("x.pos").alias("pos"))
    first = t.groupBy("qkey").agg(F.min("pos").alias("p0"))
    return t.join(first, "qkey").select("qkey", "slot", "term", (F.col("pos") - F.col("p0")).alias("offset"))


def phrase_batch(
    index: TextIndex, requests: DataFrame, k: int, pattern: str = ASCII_TOKEN, stop_words=ENGLISH_STOP_WORDS
) -> DataFrame:
    """Documents holding the phrase's slot terms at ``start + offset`` for some ``start``.

    ``tf`` is the number of such starts and the score is ``(sum of slot idf) * bm25_tf(tf)``.
    Candidates come from the posting list of each phrase's rarest slot term; positions of the
    other slots are then looked up by ``(doc, term)``.
    """
    slots = phrase_slots(requests, pattern, stop_words)
    wanted = slots.select(F.lit("").alias("_blk"), "term").distinct()
    rel = index.postings_of(wanted, positions=True)
    dfs = index.document_frequencies(rel).select("term", "df")
    sdf = index.with_stats(slots.join(dfs, "term", "left").fillna(0, ["df"]).withColumn("_blk", F.lit("")))
    qinfo = stored(sdf.groupBy("qkey").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.min("df").alias("min_df"),
        F.min_by("term", F.struct("df", "term")).alias("rarest"),
        F.collect_list(F.struct("slot", F.col("term").alias("word"), "offset")).alias("slots"),
        F.sum(bm25_idf("df", "n_docs")).alias("idf_sum"),
        F.first("avgdl").alias("avgdl"),
    ), "phrases")
    live = qinfo.where(F.col("min_df") > 0)
    cands = live.join(rel.select(F.col("term").alias("rarest"), "doc"), "rarest").select(
        "qkey", "doc", F.explode("slots").alias("s")
    )
    occ = (
        cands.select("qkey", "doc", F.col("s.slot").alias("slot"), F.col("s.word").alias("term"), F.col("s.offset").alias("offset"))
        .join(rel.select("doc", "term", "positions"), ["doc", "term"])
        .select("qkey", "doc", "slot", F.explode(F.transform("positions", lambda p: p - F.col("offset"))).alias("start"))
    )
    starts = occ.groupBy("qkey", "doc", "start").agg(F.count_distinct("slot").alias("n"))
    tf = (
        starts.join(qinfo.select("qkey", "n_slots", "idf_sum", "avgdl"), "qkey")
        .where(F.col("n") == F.col("n_slots"))
        .groupBy("qkey", "doc", "idf_sum", "avgdl")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    scored = tf.join(index.docs.select("doc", "dl"), "doc").withColumn("score", F.col("idf_sum") * bm25_tf("tf", "dl", "avgdl"))
    return top_k_per_group(scored, ["qkey"], by_score(), k).select(*RESULT_COLS)


def phrase_search(index: TextIndex, phrase: str, k: int = 10) -> DataFrame:
    check_k(k)
    spark = index.postings.sparkSession
    held = index.restricted(F.col("term").isin(analysed_words(spark, phrase)))
    return _single(phrase_batch(held, _requests(spark, phrase), k))


# ---------------------------------------------------------------- match all


def match_all(docs: DataFrame, doc_col: str, k: int = 10) -> DataFrame:
    """Every document matches with score 1.0; the ``k`` lowest keys are returned."""
    check_k(k)
    d = docs.select(F.col(doc_col).alias("doc")).distinct().withColumn("score", F.lit(1.0))
    limited = d.orderBy("doc").limit(k)
    return top_k_per_group(limited.withColumn("_g", F.lit(0)), ["_g"], [F.col("doc").asc()], k).select(
        "rank", "doc", "score"
    )
