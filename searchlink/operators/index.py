"""Inverted index as ordinary tables.

A ``TextIndex`` holds four DataFrames:

* ``postings``: ``_blk, doc, term, tf, dl, n, positions`` — one row per term and document;
* ``docs``: ``_blk, doc, dl, n`` — documents with at least one term;
* ``terms``: ``_blk, term, df, cf`` — document and collection frequency;
* ``stats``: ``_blk, n_docs, avgdl`` — per block (one row for an unblocked index).

``n`` is a document's multiplicity: when many source rows carry the same text (every
petition row of one employer city, say) the index holds the distinct value once with its row
count, and every statistic counts rows, so scores equal those of the row-level index.

``_blk`` is the block key (a non-null string; every document of an unblocked index shares
the empty key), so blocked and unblocked indexes use the same operators. ``doc`` is the
document key and also the tie-breaker of every ranking.

Building is one pass: each document row is analysed into an ``array<struct<term, pos>>`` with
higher-order functions, its length is taken from the array, and the array is exploded and
aggregated by ``(doc, term)``. When the input is already hash-partitioned by the document key
(as after de-duplication) the aggregation needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import bm25, tfidf
from ..functions.text import ASCII_TOKEN, ENGLISH_STOP_WORDS, positioned_terms

NO_BLOCK = ""


def block_key(c: Column | str | None) -> Column:
    """Non-null block key; a null block value is a block of its own."""
    if c is None:
        return F.lit(NO_BLOCK)
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), c.cast("string")))


@dataclass
class TextIndex:
    postings: DataFrame
    docs: DataFrame
    blocked: bool = False
    #: The analysed tokens that ``postings`` group, until those are saved or persisted.
    tokens: DataFrame | None = None
    #: Statistics stored with a saved index; where absent they are counted.
    stored_terms: DataFrame | None = None
    stored_stats: DataFrame | None = None

    @property
    def terms(self) -> DataFrame:
        return self.stored_terms or self.postings.groupBy("_blk", "term").agg(
            F.sum("n").cast("long").alias("df"), F.sum(F.col("tf") * F.col("n")).cast("long").alias("cf")
        )

    @property
    def stats(self) -> DataFrame:
        return self.stored_stats or self.docs.groupBy("_blk").agg(
            F.sum("n").cast("long").alias("n_docs"),
            (F.sum(F.col("dl") * F.col("n")) / F.sum("n")).alias("avgdl"),
        )

    def with_stats(self, df: DataFrame) -> DataFrame:
        """Attach ``n_docs`` and ``avgdl`` of each row's block.

        For an unblocked index the two values are scalar subqueries, evaluated once; for a
        blocked index they come from a join on the block key, which adaptive execution
        broadcasts when the per-block table is small.
        """
        if not self.blocked:
            counted = self.docs.select(F.sum("n").cast("long").alias("n_docs"), (F.sum(F.col("dl") * F.col("n")) / F.sum("n")).alias("avgdl"))
            both = (self.stored_stats or counted).select(F.struct("n_docs", "avgdl")).scalar()
            return df.withColumn("_st", both).withColumn("n_docs", F.col("_st.n_docs")).withColumn(
                "avgdl", F.col("_st.avgdl")
            ).drop("_st")
        return df.join(self.stats, "_blk")

    @property
    def vocabulary(self) -> DataFrame:
        """Every distinct ``_blk, term``."""
        if self.stored_terms:
            return self.stored_terms.select("_blk", "term")
        return (self.postings if self.tokens is None else self.tokens).select("_blk", "term").distinct()

    def postings_of(self, wanted: DataFrame, positions: bool = False) -> DataFrame:
        """Postings of the terms ``wanted(_blk, term)`` only, with ``positions`` on request.

        On an index that is still being built, other terms go before tokens are grouped.
        """
        if self.tokens is None:
            held = self.postings if positions else self.postings.drop("positions")
            return held.join(wanted, ["_blk", "term"], "left_semi")
        return group_tokens(self.tokens.join(wanted, ["_blk", "term"], "left_semi"), positions)

    def document_frequencies(self, postings: DataFrame) -> DataFrame:
        """``_blk, term, df`` for the terms of ``postings``, which holds all postings of these terms."""
        return self.stored_terms or postings.groupBy("_blk", "term").agg(F.sum("n").alias("df"))

    def restricted(self, condition: Column) -> "TextIndex":
        """The postings of those terms only that meet ``condition`` on the column ``term``.

        Statistics of the collection still cover every document. A condition on literals reaches the
        scan of a saved index, which then skips all row groups without such terms.
        """
        keep = lambda df: df and df.where(condition)
        return replace(self, postings=keep(self.postings), tokens=keep(self.tokens), stored_terms=keep(self.stored_terms))

    def persist(self) -> "TextIndex":
        self.postings.persist()
        self.docs.persist()
        self.tokens = None
        return self


def group_tokens(tokens: DataFrame, positions: bool) -> DataFrame:
    """One posting per document and term: its frequency and, on request, its positions."""
    aggs = [F.count(F.lit(1)).cast("int").alias("tf")]
    if positions:
        aggs.append(F.array_sort(F.collect_list("pos")).alias("positions"))
    postings = tokens.groupBy("doc", "_blk", "dl", "n", "term").agg(*aggs)
    return postings.select("_blk", "doc", "term", "tf", "dl", "n", *(["positions"] if positions else []))


def build_index(
    docs: DataFrame,
    doc_col: str,
    text: Column | str,
    pattern: str = ASCII_TOKEN,
    stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS,
    block: Column | str | None = None,
    positions: bool = True,
    multiplicity: Column | str | None = None,
    analysis: Callable[[Column | str], Column] | None = None,
) -> TextIndex:
    """Analyse ``text`` of every row of ``docs`` and build the index tables.

    ``doc_col`` must identify a document (within its block). Tokens are lower-cased matches
    of ``pattern``; positions count all tokens from 0 before ``stop_words`` are removed, and
    ``dl`` counts the tokens that remain. Documents left without terms get no rows.
    ``multiplicity`` gives the number of source rows a document stands for (default 1).
    ``analysis`` replaces ``pattern`` and ``stop_words``: it turns the text into an array of
    ``struct<term, pos>``, such as stems, n-grams or the whole value as one term.
    """
    if multiplicity is None:
        mult = F.lit(1).cast("long")
    else:
        mult = (F.col(multiplicity) if isinstance(multiplicity, str) else multiplicity).cast("long")
    analysed = docs.select(
        block_key(block).alias("_blk"),
        F.col(doc_col).alias("doc"),
        mult.alias("n"),
        (analysis(text) if analysis else positioned_terms(text, pattern, stop_words)).alias("_t"),
    ).withColumn("dl", F.size("_t").cast("int"))
    tokens = analysed.select("_blk", "doc", "dl", "n", F.explode("_t").alias("x")).select(
        "_blk", "doc", "dl", "n", F.col("x.term").alias("term"), F.col("x.pos").alias("pos")
    )
    # Exploding drops documents without terms by itself; only the table of documents needs a filter.
    with_terms = analysed.select("_blk", "doc", "dl", "n").where(F.col("dl") > 0)
    return TextIndex(group_tokens(tokens, positions), with_terms, blocked=block is not None, tokens=tokens)


def weighted_postings(index: TextIndex, postings: DataFrame, terms: DataFrame, model: str = "bm25") -> DataFrame:
    """``postings`` rows with a weight ``w``: BM25 (default) or classic TF-IDF.

    ``terms`` supplies ``_blk, term, df`` for the terms present in ``postings``.
    """
    scored = index.with_stats(postings.join(terms.select("_blk", "term", "df"), ["_blk", "term"]))
    if model == "bm25":
        w = bm25("tf", "dl", "df", "n_docs", "avgdl")
    elif model == "tfidf":
        w = tfidf("tf", "dl", "df", "n_docs")
    else:
        raise ValueError(f"unknown similarity {model!r}")
    return scored.withColumn("w", w)


def query_term_postings(index: TextIndex, qterms: DataFrame, model: str = "bm25") -> DataFrame:
    """Weighted postings ``(_blk, doc, term, df, w)`` of the terms used by the queries."""
    wanted = qterms.select("_blk", "term").distinct()
    rel = index.postings_of(wanted)
    return weighted_postings(index, rel, index.document_frequencies(rel), model).select("_blk", "doc", "term", "df", "w")


def index_tables(index: TextIndex) -> dict[str, DataFrame]:
    """The tables that make up a saved index."""
    return {"postings": index.postings, "docs": index.docs, "terms": index.terms, "stats": index.stats}


def save_index(index: TextIndex, path: str) -> None:
    """Write the index tables as Parquet, postings and terms range-partitioned and sorted by
    term so that Parquet min/max statistics let a term lookup skip row groups. Postings are
    partitioned by document as well, so a term that most documents hold spans several files;
    adaptive execution fits the number of files to the data."""
    # The four tables derive from the same analysis; keep it for the duration of the save.
    kept = replace(index, postings=index.postings.persist(), docs=index.docs.persist(), tokens=None)
    for name, df in index_tables(kept).items():
        if "term" in df.columns:
            order = ["term", "_blk", *(["doc"] if "doc" in df.columns else [])]
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    kept.postings.unpersist()
    kept.docs.unpersist()


def load_index(spark: SparkSession, path: str, blocked: bool = False) -> TextIndex:
    """The index saved under ``path``, with its stored statistics."""
    postings, docs, terms, stats = (spark.read.parquet(f"{path}/{name}") for name in ("postings", "docs", "terms", "stats"))
    return TextIndex(postings, docs, blocked, stored_terms=terms, stored_stats=stats)
