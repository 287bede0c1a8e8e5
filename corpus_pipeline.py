"""From raw documents to a token-counted training mix, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps; every result is
written as Parquet and read back as the next stage's input, so a stage can be rerun on its own. An
empty table passes through all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlink.llm import bpe, jobs, mixing, passages, simhash, toxicity
from searchlink.llm.staging import staged
from searchlink.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def carrying_others(stage: Stage) -> Stage:
    """Let further columns of the documents pass through ``stage`` under neutral names, so that none
    clashes with a column that an operator adds."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        neutral = [c if c in OWN_COLUMNS else f"carried_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), base_dir).toDF(*docs.columns)

    return run


@carrying_others
def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit.

    Only the text counts: rows with null or empty texts stay, and repeated rows go or stay together.
    """
    labels = read_table(spark, base_dir, "labels")
    scored = toxicity.score_toxicity(docs, labels, *docs.columns, usable=~jobs.held_out())
    return scored.where(F.col("score") < jobs.TOXIC).select(*docs.columns)


@carrying_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows count by their id and text together, so an id with two texts loses only what is a copy. Rows
    without an id stay only where no row with one is alike. Null, empty and blank texts are copies of
    each other.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("row", row)
    groups = simhash.near_duplicate_groups(keyed.select("row", "text"), "row")
    copies = groups.where(F.col("row") != F.col("component_id")).select("row").distinct()
    return keyed.join(copies, "row", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


@carrying_others
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that others hold already; ones left without words go.

    Rows without an id, null and empty texts come back unchanged.
    """
    cleaned = passages.remove_repeated_passages(docs)
    emptied = (F.col("removed_words") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


@carrying_others
def mix_by_weight(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for.

    A null source is a source like others; documents without words stay once.
    """
    return mixing.mix_sources(docs)


def count_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with counts and digests; null texts have none."""
    return bpe.encode_texts(docs, jobs.default_ranks(), "doc_id", "source", decoded=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_weight),
    ("tokens", count_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
