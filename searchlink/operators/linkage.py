"""Record linkage and blocked deduplication built on ranked retrieval.

A linker turns each left record into a set of match terms. Left records with the same term
set in the same block ask the same question, so each distinct ``(block, term set)`` is
answered once by ``match_terms`` and the answers are joined back to the records. A hot name
shared by a third of the records therefore costs one query, not one per record.

Records whose name yields no term take the match-all fallback: the ``k`` first documents of
their block, computed once per block with a two-phase window group limit and attached by an
equi-join on the block key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import term_set_key
from .index import TextIndex, block_key
from .retrieval import match_terms, match_weighted
from .topk import top_k_per_group


def keyed_terms(left: DataFrame, terms: Column, block: Column | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Attach ``_blk``, ``_terms`` and ``qkey`` to ``left``; return it with the distinct
    query rows ``(_blk, qkey, term)``."""
    keyed = left.withColumn("_terms", F.array_distinct(terms)).withColumn("_blk", block_key(block)).withColumn(
        "qkey", term_set_key(F.col("_terms"))
    )
    queries = (
        keyed.where(F.size("_terms") > 0)
        .select("_blk", "qkey", "_terms")
        .distinct()
        .select("_blk", "qkey", F.explode("_terms").alias("term"))
    )
    return keyed, queries


def answer_term_sets(
    index: TextIndex, queries: DataFrame, k: int, mode: str, broadcast_queries: bool = False
) -> DataFrame:
    """``(_blk, qkey, doc, score, rank)`` for every distinct term set."""
    return match_terms(index, queries, k, mode, broadcast_queries=broadcast_queries)


def answer_weighted(wpost: DataFrame, queries: DataFrame, k: int, mode: str) -> DataFrame:
    return match_weighted(wpost, queries, k, mode)


def first_docs_per_block(
    docs: DataFrame, doc_col: str, k: int, block: Column | str | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """``(_blk, doc, rank, *extra)``: the ``k`` lowest document keys of each block, nulls
    last, computed with a two-phase window group limit."""
    d = docs.select(block_key(block).alias("_blk"), F.col(doc_col).alias("doc"), *extra)
    return top_k_per_group(d, ["_blk"], [F.col("doc").asc_nulls_last()], k)


def expand_multiplicity(hits: DataFrame, k: int, group_cols: list[str]) -> DataFrame:
    """Turn ranked distinct values with row counts ``n`` into ranked rows, cut at ``k``.

    A value ranked after values holding ``s`` rows fills ranks ``s + 1`` to ``s + n``. The
    window runs over at most ``k`` values per group.
    """
    w = Window.partitionBy(*group_cols).orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    started = hits.withColumn("_start", F.coalesce(F.sum("n").over(w), F.lit(0)))
    live = started.where(F.col("_start") < k)
    return live.withColumn(
        "rank", F.explode(F.sequence(F.col("_start") + 1, F.least(F.col("_start") + F.col("n"), F.lit(k))))
    ).drop("_start").withColumn("rank", F.col("rank").cast("long"))


def hit_names(hits: DataFrame, order_col: str, name_col: str, out: str) -> Column:
    """Aggregate expression: the non-null ``name_col`` of the hits in ``order_col`` order."""
    arr = F.array_sort(F.collect_list(F.struct(F.col(order_col), F.col(name_col).alias("v"))))
    return F.filter(F.transform(arr, lambda x: x["v"]), lambda v: v.isNotNull()).alias(out)
