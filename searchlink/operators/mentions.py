"""Mentions of known phrases in token sequences.

A body is never compared with every phrase. Its pairs of neighbouring tokens are joined with the
pairs that phrases begin with, which tells how long the phrases starting there can be. Only runs of
these lengths are cut out and joined with the phrases themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_mentions(bodies: DataFrame, phrases: DataFrame) -> DataFrame:
    """``doc, phrase, start, end`` for ``bodies (doc, tokens)`` and distinct ``phrases (phrase)``.

    ``phrase`` is two tokens or more, joined by spaces. ``start`` counts from 0, ``end`` is exclusive.
    A run within a longer mention is left out; runs that overlap otherwise all count.
    """
    words = F.split("phrase", " ")
    opening = phrases.select("phrase", F.array_join(F.slice(words, 1, 2), " ").alias("pair"), F.size(words).alias("length"))
    lengths = opening.groupBy("pair").agg(F.collect_set("length").alias("lengths"))

    pairs = F.zip_with(F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - 1, F.lit(0))), F.slice("tokens", F.lit(2), F.size("tokens")), lambda a, b: F.concat_ws(" ", a, b))
    starts = bodies.select("doc", F.posexplode(pairs).alias("start", "pair")).join(lengths, "pair")
    starts = starts.groupBy("doc").agg(F.collect_list(F.struct("start", "lengths")).alias("starts"))

    # The runs are cut before they are exploded, so that no row carries the whole body.
    cut = F.transform("starts", lambda s: F.transform(s["lengths"], lambda n: F.struct(
        F.array_join(F.slice("tokens", s["start"] + 1, n), " ").alias("phrase"), s["start"].alias("start"), (s["start"] + n).alias("end"), (s["start"] + n <= F.size("tokens")).alias("whole")
    )))
    runs = bodies.join(starts, "doc").select("doc", F.explode(F.flatten(cut)).alias("run")).select("doc", "run.*").where("whole").drop("whole")
    found = runs.join(phrases, "phrase")
    before = Window.partitionBy("doc").orderBy("start", F.col("end").desc()).rowsBetween(Window.unboundedPreceding, -1)
    outer = found.withColumn("reach", F.max("end").over(before))
    return outer.where(F.coalesce(F.col("reach") < F.col("end"), F.lit(True))).select("doc", "phrase", "start", "end")
