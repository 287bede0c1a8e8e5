"""A learned match decision for city spellings against gazetteer places.

Each reviewed pair gets string-similarity features computed with built-in column functions
(the all-long-words rule, token overlaps with the name and the ASCII name, edit similarity of
the compacted spellings, exact and alternate-name matches, the feature class), and a
distributed logistic regression from ``pyspark.ml`` is trained on the pairs not held out.
Every joined pair is then scored with its match probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import UNICODE_TOKEN, link_terms, token_array
from ..sources.tables import read_table

FEATURES = [
    "all_terms", "frac_terms", "jac_name", "jac_ascii", "edit_ascii", "edit_name", "exact_ascii",
    "in_alternates", "edit_alternates", "is_populated", "no_left",
]


def _compact(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def _jaccard(a: Column, b: Column) -> Column:
    u = F.size(F.array_union(a, b))
    return F.when(u > 0, F.size(F.array_intersect(a, b)) / u).otherwise(F.lit(0.0))


def _edit_sim(a: Column, b: Column) -> Column:
    m = F.greatest(F.length(a), F.length(b))
    return F.when(m > 0, F.lit(1.0) - F.levenshtein(a, b) / m).otherwise(F.lit(0.0))


def pair_features(pairs: DataFrame) -> DataFrame:
    """Feature columns for rows holding ``left_name`` and the place's ``name``, ``asciiname``,
    ``alternatenames`` and ``featureclass``."""
    left = F.coalesce(F.col("left_name"), F.lit(""))
    terms = F.array_distinct(F.coalesce(link_terms(left, lower=True), F.array().cast("array<string>")))
    ntok = F.coalesce(token_array("name", UNICODE_TOKEN), F.array().cast("array<string>"))
    atok = F.coalesce(token_array("asciiname", UNICODE_TOKEN), F.array().cast("array<string>"))
    ltok = F.coalesce(token_array(left, UNICODE_TOKEN), F.array().cast("array<string>"))
    alts = F.coalesce(F.transform(F.split(F.col("alternatenames"), ","), lambda a: _compact(a)), F.array().cast("array<string>"))
    lc = _compact(left)
    held = F.size(F.filter(terms, lambda t: F.array_contains(ntok, t)))
    return pairs.select(
        "*",
        F.when((F.size(terms) > 0) & (held == F.size(terms)), 1.0).otherwise(0.0).alias("all_terms"),
        F.when(F.size(terms) > 0, held / F.size(terms)).otherwise(F.lit(0.0)).alias("frac_terms"),
        _jaccard(ltok, ntok).alias("jac_name"),
        _jaccard(ltok, atok).alias("jac_ascii"),
        _edit_sim(lc, _compact(F.coalesce("asciiname", F.lit("")))).alias("edit_ascii"),
        _edit_sim(lc, _compact(F.coalesce("name", F.lit("")))).alias("edit_name"),
        F.when(lc == _compact(F.coalesce("asciiname", F.lit(""))), 1.0).otherwise(0.0).alias("exact_ascii"),
        F.when(F.array_contains(alts, lc), 1.0).otherwise(0.0).alias("in_alternates"),
        F.coalesce(F.array_max(F.transform(alts, lambda a: _edit_sim(lc, a))), F.lit(0.0)).alias("edit_alternates"),
        F.when(F.col("featureclass") == "P", 1.0).otherwise(0.0).alias("is_populated"),
        F.when(F.col("left_name").isNull(), 1.0).otherwise(0.0).alias("no_left"),
    )


def link_match_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the labelled pairs whose ``label_id`` is not a multiple of 5 and score every
    joined pair: ``(label_id, p_match, held_out)``."""
    labels = read_table(spark, base_dir, "match_labels").select("label_id", "left_name", "geonameid", "is_match")
    places = read_table(spark, base_dir, "places").select("geonameid", "name", "asciiname", "alternatenames", "featureclass")
    data = pair_features(labels.join(places, "geonameid")).withColumn("held_out", F.col("label_id") % 5 == 0)
    data = data.withColumn("label", F.col("is_match").cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select("label_id", vector_to_array("probability")[1].alias("p_match"), "held_out")
