"""Search for many queries at once, one shard of the documents at a time.

Where a word occurs in a large share of all documents, joining queries with postings makes
far more rows than there are hits. Here documents are dealt to shards, and every query visits every
shard. Only documents that can be among a query's ``k`` best leave a shard, so what is shuffled grows
with the postings, the queries and the hits, not with the postings that queries meet.

Within a shard a query takes its terms by their largest weight, and stops when all terms left can't
lift a document to the score that ``k`` documents reach already. Frequent terms, which weigh little, are
then only looked up for the documents found. The result is exact; weights have to be positive.

Queries that need all of their terms start from the shortest list in the shard and look up the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored
from .index import TextIndex, query_term_postings
from .topk import ROUNDING, by_score, top_k_per_group

#: Postings that a shard holds at most, on average: about 200 MB while it is searched.
SHARD_POSTINGS = 4_000_000
#: Smaller tables are dealt to this many shards, if each gets ``LEAST_POSTINGS``, so that all cores have work.
SHARDS, LEAST_POSTINGS = 24, 200_000
#: Query terms that visit a shard together at most.
BLOCK_TERMS = 16_000_000


class Shard:
    """The postings of some documents, by term and then document."""

    def __init__(self, postings: pa.Table) -> None:
        terms = postings["term"].combine_chunks().dictionary_encode()
        docs = postings["doc"].combine_chunks().dictionary_encode()
        self.terms = terms.dictionary
        in_order = pc.sort_indices(docs.dictionary)
        self.docs = docs.dictionary.take(in_order)
        place = np.empty(len(in_order), np.int64)
        place[in_order.to_numpy()] = np.arange(len(in_order))
        term, doc = terms.indices.to_numpy().astype(np.int64), place[docs.indices.to_numpy()]
        order = np.argsort(term * len(place) + doc)
        self.doc, self.weight = doc[order], postings["w"].to_numpy()[order]
        self.start = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(self.terms)))))
        self.largest = np.maximum.reduceat(self.weight, self.start[:-1])
        self.score = np.zeros(len(place))

    def best(self, terms: np.ndarray, reached: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for ``terms`` and their scores, without those that score less than ``reached``."""
        terms = terms[np.argsort(-self.largest[terms])]
        left = np.cumsum(self.largest[terms][::-1])[::-1].tolist() + [0.0]
        lists = [(self.doc[a:b], self.weight[a:b]) for a, b in zip(self.start[terms].tolist(), self.start[terms + 1].tolist(), strict=True)]
        n = 0
        while n < len(lists) and left[n] >= reached:
            docs, weights = lists[n]
            self.score[docs] += weights
            n += 1
            if len(docs) >= k and n < len(lists):
                reached = max(reached, np.partition(self.score[docs], len(docs) - k)[len(docs) - k] - ROUNDING)
        found = [docs[self.score[docs] + left[n] >= reached] for docs, _ in lists[:n]]
        found = found[0] if n == 1 else np.unique(np.concatenate(found)) if n else np.empty(0, np.int64)
        scores = self.score[found]
        for docs, _ in lists[:n]:
            self.score[docs] = 0.0
        for docs, weights in lists[n:]:
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores += np.where(docs[at] == found, weights[at], 0.0)
        kept = scores >= reached
        return first_k(found[kept], scores[kept], k)

    def best_of_all(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that hold every one of ``terms``, and their scores."""
        first, *others = sorted(zip(self.start[terms].tolist(), self.start[terms + 1].tolist(), strict=True), key=lambda ends: ends[1] - ends[0])
        found, scores = self.doc[slice(*first)], self.weight[slice(*first)]
        for a, b in others:
            at = a + np.minimum(np.searchsorted(self.doc[a:b], found), b - a - 1)
            held = self.doc[at] == found
            found, scores = found[held], scores[held] + self.weight[at[held]]
        return first_k(found, scores, k)


def first_k(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` first of ``docs`` by rounded score, then key."""
    if len(docs) <= k:
        return docs, scores
    near = np.flatnonzero(scores >= np.partition(scores, len(docs) - k)[len(docs) - k] - ROUNDING)
    first = near[np.lexsort((docs[near], -np.floor(scores[near] * 1e6 + 0.5)))[:k]]
    return docs[first], scores[first]


def search_shard(postings: pa.Table, queries: pa.Table, k: int, mode: str = "any") -> pa.Table:
    """``_blk, qkey, doc, score`` of the best documents of one shard for each query."""
    if not postings.num_rows or not queries.num_rows:
        return pa.table([queries["_blk"][:0], queries["qkey"][:0], postings["doc"][:0], pa.array([], pa.float64())], names=["_blk", "qkey", "doc", "score"])
    shard = Shard(postings)
    asked = queries["terms"].combine_chunks()
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(asked).to_numpy())))
    terms = pc.fill_null(pc.index_in(asked.flatten(), shard.terms), -1).to_numpy().astype(np.int64)
    reached = queries["reached"].to_numpy()
    # Most queries end here: they need a term that this shard lacks, or their terms can't reach the score in it.
    if mode == "all":
        absent = np.concatenate(([0], np.cumsum(terms < 0)))
        live = absent[ends[1:]] == absent[ends[:-1]]
    else:
        most = np.concatenate(([0.0], np.cumsum(np.where(terms >= 0, shard.largest[terms], 0.0))))
        live = most[ends[1:]] - most[ends[:-1]] >= reached - ROUNDING
    rows, docs, scores = [], [], []
    for i in np.flatnonzero(live).tolist():
        held = terms[ends[i] : ends[i + 1]]
        found, score = shard.best_of_all(held, k) if mode == "all" else shard.best(held[held >= 0], reached[i], k)
        rows.append(np.full(len(found), i))
        docs.append(found)
        scores.append(score)
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    hits = queries.select(["_blk", "qkey"]).take(pa.array(joined(rows, np.int64)))
    return hits.append_column("doc", shard.docs.take(pa.array(joined(docs, np.int64)))).append_column("score", pa.array(joined(scores, np.float64)))


def best_by_shard(wpost: DataFrame, queries: DataFrame, k: int, mode: str = "any") -> DataFrame:
    """``(_blk, qkey, doc, score, rank)``: the ``k`` best documents of each query ``(_blk, qkey, term)``,
    holding at least one of its terms or, with ``mode="all"``, every one.

    ``wpost (_blk, doc, term, w)`` is read several times, so it should be a stored table."""
    queries = queries.select("_blk", "qkey", "term").where(F.col("term").isNotNull()).distinct()
    n = wpost.count()
    n_shards = max(-(-n // SHARD_POSTINGS), min(SHARDS, -(-n // LEAST_POSTINGS)), 1)
    if mode == "all":
        asked = queries.groupBy("_blk", "qkey").agg(F.collect_list("term").alias("terms"), F.lit(0.0).alias("reached"))
    else:
        # The k best documents of a term score at least their weight for it in every query with that term.
        per_term = top_k_per_group(wpost.select("_blk", "term", "w"), ["_blk", "term"], [F.col("w").desc()], k, "place")
        per_term = per_term.groupBy("_blk", "term").agg(F.max(F.when(F.col("place") == k, F.col("w"))).alias("kth"))
        asked = queries.join(per_term, ["_blk", "term"]).groupBy("_blk", "qkey").agg(
            F.collect_list("term").alias("terms"), (F.coalesce(F.max("kth"), F.lit(0.0)) - ROUNDING).alias("reached")
        )
    n_blocks = max(-(-queries.count() // BLOCK_TERMS), 1)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    shards = wpost.select("_blk", "doc", "term", "w", dealt("doc", n_shards).alias("shard")).withColumn("block", every(n_blocks))
    visits = asked.withColumn("block", dealt("qkey", n_blocks)).withColumn("shard", every(n_shards))
    kinds = {c: df.schema[c].dataType.simpleString() for df, c in ((queries, "qkey"), (wpost, "doc"))}
    cell = ["_blk", "shard", "block"]
    # Shards are few and heavy; dealt to more partitions than there are cells, hardly any wait behind others in one task.
    shards, visits = (side.repartition(4 * n_shards * n_blocks, *cell) for side in (shards, visits))
    hits = shards.groupBy(*cell).cogroup(visits.groupBy(*cell)).applyInArrow(
        lambda postings, some: search_shard(postings, some, k, mode), f"_blk string, qkey {kinds['qkey']}, doc {kinds['doc']}, score double"
    )
    return top_k_per_group(hits, ["_blk", "qkey"], by_score(), k).select("_blk", "qkey", "doc", "score", "rank")


def search_long_texts(index: TextIndex, queries: DataFrame, k: int) -> DataFrame:
    """:func:`best_by_shard` with BM25 weights from ``index``."""
    return best_by_shard(stored(query_term_postings(index, queries), "weighted-postings"), queries, k)
