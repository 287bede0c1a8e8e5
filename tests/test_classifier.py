"""The match classifier reaches its quality bar on held-out labelled pairs."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from searchlink.plans.classifier import link_match_classifier
from searchlink.sources.tables import read_table


def quality(spark, base):
    out = link_match_classifier(spark, base)
    lab = read_table(spark, base, "match_labels").select("label_id", F.col("is_match").cast("double").alias("y"))
    held = out.where("held_out").join(lab, "label_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_match", labelCol="y").evaluate(held)
    acc = held.select(F.avg(((F.col("p_match") >= 0.5).cast("double") == F.col("y")).cast("double"))).first()[0]
    return out, auc, acc


def test_quality_bar(spark, data_root):
    import os

    out, auc, acc = quality(spark, os.path.join(data_root, "sf0.1"))
    assert auc >= 0.9 and acc >= 0.85, (auc, acc)
    assert out.where((F.col("p_match") < 0) | (F.col("p_match") > 1)).count() == 0


def test_one_row_per_joined_label(spark, sf001):
    out = link_match_classifier(spark, sf001)
    assert out.count() == out.select("label_id").distinct().count()
