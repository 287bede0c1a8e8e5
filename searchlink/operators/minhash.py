"""Near-duplicate detection with word shingles, MinHash and banded locality-sensitive hashing.

Documents with identical shingle sets are first collapsed into one representative, so copies
never meet in a bucket; copies are paired among themselves afterwards (their Jaccard is 1).
Representatives get ``bands * rows`` MinHash values, computed with built-in hash functions
over the shingle array; two representatives become candidates when all ``rows`` values of
some band agree. With 20 bands of 5 rows a pair with Jaccard 0.8 is a candidate with
probability 1 - (1 - 0.8**5)**20 > 0.999. Every candidate is verified with its exact Jaccard
similarity, so no false pair is returned. Shingles are compared as 64-bit hashes; their text never
leaves the task that cut it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored


def shingles(tokens: Column, width: int = 5) -> Column:
    """Distinct runs of ``width`` consecutive tokens, joined by spaces (empty when shorter)."""
    n = F.size(tokens) - width + 1
    return F.when(
        n >= 1,
        F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(tokens, i, width), " "))),
    ).otherwise(F.array().cast("array<string>"))


def band_keys(hashes: Column, bands: int, rows: int) -> Column:
    """One key per band: a hash of the band's ``rows`` MinHash values.

    MinHash value ``j`` is the minimum over the shingle hashes of a hash seeded with ``j``.
    Written as one nested higher-order expression, each value is computed once per document
    and the generated code stays small.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(
            F.transform(
                F.sequence(b * rows, b * rows + rows - 1),
                lambda j: F.array_min(F.transform(hashes, lambda h: F.xxhash64(j, h))),
            )
        ),
    )


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """``(doc_a, doc_b, jaccard)`` with ``doc_a < doc_b`` for documents ``(doc, sh)`` whose
    shingle sets have Jaccard similarity at least ``threshold``."""
    hashed = stored(docs.select("doc", F.transform("sh", lambda x: F.xxhash64(x)).alias("hs")), "shingle-hashes")
    # Two independent hashes of the whole set tell sets apart without moving them.
    print_ = F.struct(F.xxhash64("hs").alias("a"), F.xxhash64(F.lit(1), F.reverse("hs")).alias("b"))
    d = hashed.where(F.size("hs") > 0).withColumn("hs", F.sort_array("hs")).withColumn("print", print_)
    reps = d.groupBy("print").agg(F.min("doc").alias("rep"))
    members = stored(d.select("doc", "print").join(reps, "print").select("doc", "rep"), "shingle-set-members")
    s = d.select(F.col("doc").alias("rep"), "hs").join(members.select("rep").distinct(), "rep", "left_semi")

    banded = stored(s.select("rep", F.posexplode(band_keys(F.col("hs"), bands, rows)).alias("band", "key")), "minhash-bands")
    a, b = banded.alias("a"), banded.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.rep") < F.col("b.rep"))) \
        .select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb")).distinct()
    verified = (
        cand.join(s.select(F.col("rep").alias("ra"), F.col("hs").alias("sa")), "ra")
        .join(s.select(F.col("rep").alias("rb"), F.col("hs").alias("sb")), "rb")
        .withColumn("jaccard", F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
        .where(F.col("jaccard") >= F.lit(threshold))
        .select("ra", "rb", "jaccard")
    )
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (
        verified.join(ma, F.col("ma.rep") == F.col("ra")).join(mb, F.col("mb.rep") == F.col("rb"))
        .select(F.least("ma.doc", "mb.doc").alias("doc_a"), F.greatest("ma.doc", "mb.doc").alias("doc_b"), "jaccard")
    )
    within = (
        ma.join(mb, (F.col("ma.rep") == F.col("mb.rep")) & (F.col("ma.doc") < F.col("mb.doc")))
        .select(F.col("ma.doc").alias("doc_a"), F.col("mb.doc").alias("doc_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)
