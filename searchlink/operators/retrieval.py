"""Ranked Boolean retrieval of many queries at once: AND and OR over term sets.

Queries are rows ``(_blk, qkey, term)``: ``qkey`` names one distinct term set within block
``_blk``. A document's score is the sum of the weights of the query terms it holds, and each
query keeps its ``k`` best documents by ``(round(score, 6) desc, doc asc)``.

Frequent terms are what make a naive equi-join on ``term`` quadratic: every query holding a
term that occurs in a third of the documents would pair with all of them. Candidates are
therefore generated so that no query enumerates the documents of a term on its own:

* **OR.** Take a document that holds exactly the terms ``S`` of a query. If it is not among the
  ``k`` best documents holding all of ``S``, ranked by their summed weights for ``S``, then ``k``
  documents beat it for the query as well, as further terms only add to their scores. So the
  candidates are the ``k`` best documents of every set of a query's terms. Each distinct set is
  answered once for all queries, starting from its rarest term. The result is exact. Queries of
  many terms have too many sets; there, bounds on the scores tell which documents can't be among
  the best, which is exact as well.
* **AND.** Documents are dealt to shards, and every query visits all of them (``operators/shards.py``).
  Only with broadcast queries a one-term query is answered by the same per-term lists, and longer ones
  walk the posting list of their rarest term and verify the other terms by ``(doc, term)`` lookups.

Candidates are then scored exactly by an equi-join on ``(_blk, doc, term)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored
from .index import TextIndex, query_term_postings
from .shards import best_by_shard
from .topk import ROUNDING, by_score, top_k_per_group

BROADCAST_MAX_BYTES = 256 << 20
#: Queries of more terms have too many term sets to list; their candidates are found by score bounds.
MOST_SET_TERMS = 8
#: How many times ``k`` documents of each term are looked at first for a score to reach.
SCOUTS = 10
#: Steps between zero and a term's largest weight.
STEPS = 16


def checked_broadcast(queries: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``queries(_blk, qkey, term)`` for broadcasting, or stop when it is too large for that.

    The plan never changes silently: a larger query table needs the shuffled variant."""
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in queries.columns), F.lit(64))
    size = queries.agg(F.sum(width)).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"{size} bytes of query terms are too many to broadcast (limit {max_bytes}); search without broadcast_queries")
    return F.broadcast(queries)


def per_term_top(wpost: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of every term's posting list, by weight then key."""
    return top_k_per_group(wpost, ["_blk", "term"], by_score("w"), k, "term_rank").drop("term_rank")


def query_terms(qdf: DataFrame) -> DataFrame:
    """``(_blk, qkey, terms)``: the terms of each query that occur at all, rarest first."""
    listed = qdf.where(F.col("df") > 0).groupBy("_blk", "qkey").agg(F.sort_array(F.collect_list(F.struct("df", "term"))).alias("t"))
    return listed.select("_blk", "qkey", F.transform("t", lambda x: x["term"]).alias("terms"))


def best_per_term_set(wpost: DataFrame, qdf: DataFrame, k: int) -> DataFrame:
    """``(_blk, qkey, doc)``: the ``k`` best documents of every set of two or more terms of each query.

    Sets that several queries share are looked up once, from the list of their rarest term, and a
    query receives ``k`` documents per set at most."""
    short = query_terms(qdf).where(F.size("terms").between(2, MOST_SET_TERMS))
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("terms")).cast("int") - 1)
    sets = short.select("_blk", "qkey", "terms", F.explode(masks).alias("mask")).select(
        "_blk", "qkey", F.filter("terms", lambda t, i: F.getbit("mask", i) == 1).alias("set")
    ).where(F.size("set") >= 2)
    walked = sets.select("_blk", "set", F.element_at("set", 1).alias("term")).distinct().join(
        wpost.select("_blk", "term", "doc"), ["_blk", "term"]
    ).select("_blk", "set", "doc")
    # A document's searched terms travel once, as a map, so a set and a document meet in a single row.
    weights = wpost.repartition("_blk", "doc").groupBy("_blk", "doc", "term").agg(F.sum("w").alias("w")).groupBy("_blk", "doc").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "w"))).alias("weights")
    )
    # One term after the other, as lookups inside a lambda function are not compiled and take ten times as long.
    weight = lambda i: F.when(F.size("set") >= i, F.col("weights")[F.try_element_at("set", F.lit(i))]).otherwise(0.0)
    total = sum((weight(i) for i in range(2, MOST_SET_TERMS + 1)), weight(1))
    # As a generated column the sum is computed once per row, not again by the filter and the ranking.
    held = walked.join(weights, ["_blk", "doc"]).select("_blk", "set", "doc", F.explode(F.array(total)).alias("w")).where(F.col("w").isNotNull())
    lists = top_k_per_group(held, ["_blk", "set"], by_score("w"), k, "set_rank").select("_blk", "set", "doc")
    return sets.join(lists, ["_blk", "set"]).select("_blk", "qkey", "doc")


def candidates_by_bound(wpost: DataFrame, qdf: DataFrame, k: int) -> DataFrame:
    """``(_blk, qkey, doc)``: every document that can be among the ``k`` best of a query with many terms.

    The best documents of each term alone are summed up per query. That gives ``k`` documents a score
    that they reach at least, which others have to reach as well. A document's score can't exceed
    the weight of its rarest query term plus the largest weights of all more frequent ones. So a term
    introduces only documents whose weight fills the gap between the score to reach and what more
    frequent terms can add. Frequent terms hardly introduce any; they only add to scores.
    """
    listed = query_terms(qdf).where(F.size("terms") > MOST_SET_TERMS).select("_blk", "qkey", F.posexplode("terms").alias("at", "term"))
    largest = wpost.groupBy("_blk", "term").agg(F.max("w").alias("largest"))
    more_frequent = Window.partitionBy("_blk", "qkey").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    terms = listed.join(largest, ["_blk", "term"]).withColumn("others", F.coalesce(F.sum("largest").over(more_frequent), F.lit(0.0)))
    terms = stored(terms, "bounded-terms")

    heads = per_term_top(wpost, SCOUTS * k).select("_blk", "term", "doc", "w")
    scouted = terms.join(heads, ["_blk", "term"]).groupBy("_blk", "qkey", "doc").agg(F.sum("w").alias("w"))
    best = top_k_per_group(scouted, ["_blk", "qkey"], by_score("w"), k).where(F.col("rank") == k)
    to_reach = best.select("_blk", "qkey", (F.col("w") - ROUNDING).alias("to_reach"))

    # Weights are dealt to equal steps up to the term's largest, so that a query meets only postings of the steps it needs.
    step = lambda w: F.greatest(F.floor(w / F.col("largest") * STEPS), F.lit(0)).cast("int")
    gap = F.coalesce("to_reach", F.lit(0.0)) - F.col("others")
    needed = terms.join(to_reach, ["_blk", "qkey"], "left").withColumn("gap", gap).where(F.col("gap") <= F.col("largest"))
    needed = needed.select("_blk", "qkey", "term", "gap", F.explode(F.sequence(step(F.col("gap")), F.lit(STEPS))).alias("step"))
    steps = wpost.join(largest, ["_blk", "term"]).select("_blk", "term", "doc", "w", step(F.col("w")).alias("step"))
    return needed.join(steps, ["_blk", "term", "step"]).where(F.col("w") >= F.col("gap")).select("_blk", "qkey", "doc").distinct()


def match_terms(
    index: TextIndex,
    queries: DataFrame,
    k: int,
    mode: str = "any",
    model: str = "bm25",
    broadcast_queries: bool = False,
    single_terms: bool = False,
) -> DataFrame:
    """Top ``k`` documents per query: ``(_blk, qkey, doc, score, rank)``.

    ``mode`` is ``"any"`` (OR) or ``"all"`` (AND). Scores sum the weights of the distinct
    matched terms. Queries without a hit produce no rows.
    """
    qt = queries.select("_blk", "qkey", "term").where(F.col("term").isNotNull()).distinct()
    postings = query_term_postings(index, qt, model)
    if not single_terms and not (mode == "all" and broadcast_queries):
        postings = stored(postings, "weighted-postings")
    return match_weighted(postings, qt, k, mode, broadcast_queries, single_terms)


def match_weighted(
    wpost: DataFrame, queries: DataFrame, k: int, mode: str = "any", broadcast_queries: bool = False,
    single_terms: bool = False,
) -> DataFrame:
    """``match_terms`` over precomputed weighted postings ``(_blk, doc, term, df, w)``, which are read several times.

    With ``broadcast_queries`` the query-side tables are shipped whole to every task (after
    their size has been checked) instead of being shuffled; the rows are the same.
    """
    if mode not in ("any", "all"):
        raise ValueError(f"mode must be 'any' or 'all', got {mode!r}")
    if mode == "all" and not broadcast_queries and not single_terms:
        return best_by_shard(wpost, queries, k, "all")
    qt = queries.select("_blk", "qkey", "term").where(F.col("term").isNotNull()).distinct()
    # Tables with one row per query are no larger than the checked table of query terms.
    small = F.broadcast if broadcast_queries else (lambda df: df)
    if broadcast_queries:
        qt = checked_broadcast(qt)
    qdf = qt.join(wpost.select("_blk", "term", "df").distinct(), ["_blk", "term"])
    sizes = small(qt.groupBy("_blk", "qkey").agg(F.count(F.lit(1)).alias("n_terms")))

    if single_terms:
        # One term per query: the term's own top-k list is the answer.
        top = per_term_top(wpost, k).select("_blk", "term", "doc", F.col("w").alias("score"))
        hits = qt.join(top, ["_blk", "term"]).select("_blk", "qkey", "doc", "score")
        return top_k_per_group(hits, ["_blk", "qkey"], by_score(), k).select("_blk", "qkey", "doc", "score", "rank")

    lists = per_term_top(wpost, k).select("_blk", "term", "doc")
    single = qt.join(lists, ["_blk", "term"]).select("_blk", "qkey", "doc")

    if mode == "any":
        multi = best_per_term_set(wpost, qdf, k).unionByName(candidates_by_bound(wpost, qdf, k))
        cands = single.unionByName(multi).distinct()
    else:
        one = small(sizes.where(F.col("n_terms") == 1).select("_blk", "qkey"))
        single_hits = single.join(one, ["_blk", "qkey"], "left_semi")
        found = qdf.groupBy("_blk", "qkey").agg(F.count(F.lit(1)).alias("n_found"), F.min_by("term", F.struct("df", "term")).alias("term"))
        many = found.join(sizes, ["_blk", "qkey"]).where((F.col("n_terms") > 1) & (F.col("n_found") == F.col("n_terms")))
        walked = small(many.select("_blk", "qkey", "term")).join(wpost.select("_blk", "term", "doc"), ["_blk", "term"]).select("_blk", "qkey", "doc")
        cands = single_hits.unionByName(walked)

    scored = (
        cands.join(qt, ["_blk", "qkey"])
        .join(wpost.select("_blk", "doc", "term", "w"), ["_blk", "doc", "term"])
        .groupBy("_blk", "qkey", "doc")
        .agg(F.sum("w").alias("score"), F.count(F.lit(1)).alias("n_matched"))
    )
    if mode == "all":
        scored = scored.join(sizes, ["_blk", "qkey"]).where(F.col("n_matched") == F.col("n_terms"))
    return top_k_per_group(scored, ["_blk", "qkey"], by_score(), k).select("_blk", "qkey", "doc", "score", "rank")
