"""Stems learned from a collection, for languages without stemming rules.

Forms of one word begin alike and keep turning up on the same pages, more often than chance would
have it. Only terms that share their beginning within a page are compared, so the work follows the
text. The result is an ordinary table ``(term, stem)``; any other table of that shape, such as one
from a dictionary, can take its place in a search.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import UNICODE_TOKEN, token_array
from ..sources.tables import stored
from .graph import connected_components
from .index import TextIndex
from .search import term_batch


def learn_stems(docs: DataFrame, doc_col: str, text_col: str, prefix: int = 5, least_affinity: float = 0.05, least_pages: int = 2) -> DataFrame:
    """``term, stem, n_pages`` for every term of the texts.

    Two terms belong together if they share their first ``prefix`` characters, occur together in
    ``least_pages`` documents at least, and do so more often than by chance: with ``a`` and ``b``
    documents each, ``ab`` together and ``N`` in all, ``(ab - a * b / N) / (a + b)`` reaches
    ``least_affinity``. Chains of such pairs are one group, whose shortest term is the stem.
    """
    words = docs.select(F.col(doc_col).alias("doc"), F.array_distinct(token_array(text_col, UNICODE_TOKEN)).alias("terms")).where(F.size("terms") > 0)
    words = stored(words, "stem-words")
    pages = stored(words.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_pages")), "stem-pages")

    long_terms = words.select("doc", F.explode(F.filter("terms", lambda t: F.char_length(t) >= prefix)).alias("term"))
    alike = long_terms.groupBy("doc", F.substring("term", 1, prefix).alias("start")).agg(F.array_sort(F.collect_list("term")).alias("terms"))
    first = alike.where(F.size("terms") > 1).select("terms", F.posexplode("terms").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("ab")).where(F.col("ab") >= least_pages)
    of = lambda name: pages.select(F.col("term").alias(name), F.col("n_pages").alias(f"n_{name}"))
    chance = F.col("n_a") * F.col("n_b") / words.select(F.count(F.lit(1))).scalar()
    affinity = F.round((F.col("ab") - chance) / (F.col("n_a") + F.col("n_b")), 6)
    links = stored(together.join(of("a"), "a").join(of("b"), "b").where(affinity >= least_affinity).select(F.col("a").alias("src"), F.col("b").alias("dst")), "stem-links")

    linked = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    groups = connected_components(linked, links)
    shortest = groups.groupBy("component").agg(F.min(F.struct(F.char_length("id"), "id"))["id"].alias("stem"))
    stems = groups.join(shortest, "component").select(F.col("id").alias("term"), "stem")
    return pages.join(stems, "term", "left").select("term", F.coalesce("stem", "term").alias("stem"), "n_pages")


def stemmed_index(index: TextIndex, stems: DataFrame) -> TextIndex:
    """``index`` with the postings of all terms of a stem merged; terms without a stem stay as they are."""
    named = index.postings.join(stems.select("term", "stem"), "term", "left").withColumn("term", F.coalesce("stem", "term"))
    merged = named.groupBy("_blk", "doc", "term", "dl", "n").agg(F.sum("tf").cast("int").alias("tf"))
    return replace(index, postings=merged, tokens=None, stored_terms=None)


def stem_search(index: TextIndex, stems: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for any form of each word in ``requests (qkey, text)``."""
    words = requests.select("qkey", F.lower("text").alias("term")).join(stems.select("term", "stem"), "term", "left")
    return term_batch(stemmed_index(index, stems), words.select("qkey", F.coalesce("stem", "term").alias("text")), k)
