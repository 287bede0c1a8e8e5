"""The text that another text was taken from, whole or in part.

A text is the set of its shingle hashes. How much of it a source holds is the share of its shingles
that the source has too, so further text in the source doesn't matter. Three steps keep frequent
shingles, such as licence lines, from pairing every text with every source:

* Texts with the same shingles known to any source are looked up once.
* To hold ``c`` of a text's ``f`` known shingles, a source must have one of the ``f - c + 1`` rarest.
* The rarest few are looked up first. What the best source found so far holds is then the number
  to reach, which leaves hardly any shingles to look up for true copies. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

#: So many of the rarest shingles are looked up first.
SCOUTS = 4


def print_of(hashes: str) -> Column:
    """Two independent hashes that tell sets (as sorted arrays) apart."""
    return F.struct(F.xxhash64(hashes).alias("a"), F.xxhash64(F.lit(1), F.reverse(hashes)).alias("b"))


def best_sources(texts: DataFrame, sources: DataFrame, parts: int = 5) -> DataFrame:
    """``doc, source, shared``: the source that holds most shingles of each text.

    ``texts`` has ``doc, hashes`` and ``sources`` has ``source, hashes``, arrays of distinct 64-bit
    hashes. Of sources that hold as many, the smallest ``source`` is taken. Texts of which no source
    holds at least one in ``parts`` shingles give no row.
    """
    # Stored first: a filter on the hashes would otherwise be computed from the text, shingle by shingle.
    marked = stored(sources.select("source", F.sort_array("hashes").alias("hashes")), "hashed-sources")
    marked = marked.where(F.size("hashes") > 0).withColumn("print", print_of("hashes"))
    alike = marked.groupBy("print").agg(F.min("source").alias("source"))
    held = stored(marked.select("source", "hashes").join(alike.select("source"), "source", "left_semi").dropDuplicates(["source"]), "source-hashes")
    lists = held.select("source", F.explode("hashes").alias("hash"))

    listed = texts.select("doc", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    spread = lists.join(listed.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.count(F.lit(1)).alias("df"))
    known = listed.join(spread, "hash").groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("df", "hash"))).alias("known"))
    known = known.withColumn("known", F.col("known.hash")).withColumn("print", print_of("known"))
    known = stored(known.where(F.size("known") * parts >= F.col("n")), "known-hashes")
    # Of texts with the same known shingles, the shortest asks for the fewest.
    asked = known.groupBy("print").agg(F.min(F.struct("n", "doc")).alias("shortest")).select("print", "shortest.*")
    asked = known.select("doc", "known").join(asked, "doc").withColumn("least", F.ceil(F.col("n") / parts).cast("int"))
    asked = stored(asked.select("print", "known", "least"), "asked-hashes")

    def holders(rare: Column, least: DataFrame) -> DataFrame:
        """Sources with one of the ``rare`` first known shingles, and how many they hold."""
        pairs = least.select("print", F.explode(F.slice("known", F.lit(1), rare)).alias("hash")).join(lists, "hash").select("print", "source").distinct()
        both = pairs.join(asked.select("print", "known"), "print").join(held, "source")
        return both.select("print", "source", F.size(F.array_intersect("known", "hashes")).alias("shared"))

    needed = F.size("known") - F.col("least") + 1
    first = holders(F.least(F.lit(SCOUTS), needed), asked).groupBy("print").agg(F.max("shared").alias("found"))
    raised = asked.join(first, "print", "left").withColumn("least", F.greatest("least", F.coalesce("found", F.lit(0))))
    order = F.struct((-F.col("shared")).alias("shared"), "source")
    best = holders(needed, raised).groupBy("print").agg(F.min(order).alias("best"))
    taken = known.join(best, "print").select("doc", "n", "best.source", (-F.col("best.shared")).alias("shared"))
    return taken.where(F.col("shared") * parts >= F.col("n")).drop("n")
