"""Where every document comes back when it is searched for by its own terms.

Documents with the same terms in the same numbers score alike in every search, so searches run over
distinct bags of terms, each with the number of documents it stands for. Each distinct set of terms
is searched for once, from the list of its rarest term. Only documents whose score
ties with that of the wanted one are then put in order one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import bm25, rank_key
from ..sources.tables import stored


def numbered_in_groups(rows: DataFrame, groups: list[str], order: str) -> DataFrame:
    """``rows`` with their ``number`` in their group by ``order``, from 1.

    Rows are dealt by range, so a large group lies in several partitions; each partition numbers its
    own part and adds the sizes of the parts before it.
    """
    dealt = stored(rows.repartitionByRange(*groups, order).withColumn("part", F.spark_partition_id()), "dealt-rows")
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*groups, "part").agg(F.count(F.lit(1)).alias("size")).withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(*groups, "part").orderBy(order))
    return dealt.withColumn("within", within).join(parts, [*groups, "part"]).withColumn("number", F.col("within") + F.col("earlier")).drop("within", "earlier", "size", "part")


def refind(docs: DataFrame) -> DataFrame:
    """``doc, n_hits, rank`` for ``docs (doc, terms)``, ``terms`` being an array that may hold repeats.

    A hit holds all terms of the wanted document. Hits are ranked by summed BM25 rounded to six
    decimals, then by ``doc``. Documents without terms give no rows.
    """
    bagged = stored(docs.where(F.size("terms") > 0).select("doc", F.sort_array("terms").alias("bag")), "term-bags")
    bags = bagged.groupBy("bag").agg(F.count(F.lit(1)).alias("n"))
    stats = bagged.select(F.struct(F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("bag")).alias("avgdl")))

    counted = bags.select("bag", "n", F.explode("bag").alias("term")).groupBy("bag", "n", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = counted.groupBy("term").agg(F.sum("n").alias("df"))
    weighed = counted.join(df, "term").withColumn("stats", stats.scalar()).withColumn("w", bm25("tf", F.size("bag"), "df", "stats.n_docs", "stats.avgdl"))
    held = weighed.groupBy("bag", "n").agg(F.sort_array(F.collect_list(F.struct("df", "term", "w"))).alias("held"))
    held = stored(held.select("bag", "n", F.col("held.term").alias("terms"), F.col("held.w").alias("weights")), "weighed-bags")

    # Terms are in order of rarity, the same for all bags, so a set is its list of terms.
    wanted = held.select(F.col("terms").alias("wanted")).distinct().withColumn("term", F.element_at("wanted", 1))
    lists = held.select(F.explode("terms").alias("term"), "bag", "n", "terms", "weights")
    hits = wanted.join(lists, "term").where(F.size(F.array_except("wanted", "terms")) == 0)
    parts = F.zip_with("terms", "weights", lambda t, w: F.when(F.array_contains("wanted", t), w).otherwise(0.0))
    hits = hits.select("wanted", "bag", "n", (F.size("wanted") == F.size("terms")).alias("own"), rank_key(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)).alias("score"))
    hits = stored(hits, "bag-hits")

    better = Window.partitionBy("wanted").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = hits.groupBy("wanted", "score").agg(F.sum("n").alias("size"), F.max("own").alias("own")).select(
        "wanted", "score", "own", F.coalesce(F.sum("size").over(better), F.lit(0)).alias("better"), F.sum("size").over(Window.partitionBy("wanted")).alias("n_hits")
    ).where("own").drop("own")
    tied = hits.select("wanted", "score", "bag", "own").join(levels.select("wanted", "score"), ["wanted", "score"], "left_semi").join(bagged, "bag")
    numbered = numbered_in_groups(tied.select("wanted", "score", "doc", "own"), ["wanted", "score"], "doc").where("own")
    return numbered.join(levels, ["wanted", "score"]).select("doc", "n_hits", (F.col("better") + F.col("number")).alias("rank"))
