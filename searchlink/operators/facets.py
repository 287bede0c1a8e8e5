"""Facet counts for many searches at once, over all of their hits.

A search finds every record that holds at least one of its words. Listing these hits would pair each
search for a frequent word with a large share of all records. Counts don't need the pairs: records
are counted once for every set of words that they hold, and a search adds up the counts of its own
word sets, with odd sets added and even ones subtracted, so that a record holding several of its
words counts once. The work grows with the records and the searches, not with their product.

Records and searches of many words have too many sets. They are few in short fields, and only they
are paired, through their words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import distinct_sorted
from ..sources.tables import stored
from .topk import top_k_per_group

#: Texts with more distinct words are paired instead of counted by their sets.
MOST_SET_WORDS = 6
#: Searches whose counts one task adds up. Each has a row for every value among its hits.
TASK_SEARCHES = 1000
#: Stands for the count of all hits, whatever their values.
ALL_HITS = ""


def word_sets(words: Column) -> Column:
    """Every non-empty subset of ``words``, in their order."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(words)).cast("int") - 1)
    return F.transform(masks, lambda mask: F.filter(words, lambda _, i: F.getbit(mask, i) == 1))


def facet_counts(searches: DataFrame, records: DataFrame, fields: Sequence[str], k: int = 10, most_set_words: int = MOST_SET_WORDS) -> DataFrame:
    """``qkey, field, rank, value, n, n_hits``: the ``k`` most frequent values of each field among a search's hits.

    ``searches`` has ``qkey`` and an array ``words``, ``records`` has an array ``words`` and the
    string ``fields``. Null values are not listed, but their records count in ``n_hits``. Ties are
    ordered by value; searches without hits give no rows.
    """
    values = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]
    asked = searches.select("qkey", distinct_sorted(F.col("words")).alias("words")).where(F.size("words") > 0)
    # Records with the same words and values are counted before anything else.
    held = records.select(distinct_sorted(F.col("words")).alias("words"), F.array(F.struct(F.lit(ALL_HITS).alias("field"), F.lit("").alias("value")), *values).alias("values"))
    held = stored(held.where(F.size("words") > 0).groupBy("words", "values").agg(F.count(F.lit(1)).alias("n")), "facet-records")
    short = F.size("words") <= most_set_words

    # Adaptive execution would merge the counts by their shuffled size, which is small beside that of the groups in memory.
    n_tasks = max(-(-asked.count() // TASK_SEARCHES), searches.sparkSession.sparkContext.defaultParallelism)
    sets = asked.where(short).select("qkey", F.explode(word_sets(F.col("words"))).alias("set"))
    by_set = held.where(short).select(F.explode(word_sets(F.col("words"))).alias("set"), "values", "n").join(sets.select("set").distinct(), "set", "left_semi")
    by_set = by_set.select("set", "n", F.inline("values")).where(F.col("value").isNotNull()).groupBy("set", "field", "value").agg(F.sum("n").alias("n"))
    sign = F.when(F.size("set") % 2 == 1, 1).otherwise(-1)
    counted = sets.repartition(n_tasks, "set").join(by_set, "set").select("qkey", "field", "value", (sign * F.col("n")).alias("n"))

    def meet(some: DataFrame, others: DataFrame) -> DataFrame:
        with_word = others.select("*", F.explode("words").alias("word"))
        return some.select("qkey", F.explode("words").alias("word")).join(with_word, "word").drop("word").distinct()

    paired = meet(asked.where(~short), held).unionByName(meet(asked.where(short), held.where(~short)))
    paired = paired.select("qkey", "n", F.inline("values")).where(F.col("value").isNotNull()).select("qkey", "field", "value", "n")

    every = counted.unionByName(paired).repartition(n_tasks, "qkey", "field", "value")
    counts = every.groupBy("qkey", "field", "value").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    counts = stored(counts, "facet-counts")
    hits = counts.where(F.col("field") == ALL_HITS).select("qkey", F.col("n").alias("n_hits"))
    best = top_k_per_group(counts.where(F.col("field") != ALL_HITS), ["qkey", "field"], [F.col("n").desc(), F.col("value").asc()], k)
    return best.join(hits, "qkey").select("qkey", "field", "rank", "value", "n", "n_hits")
