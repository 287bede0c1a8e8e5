"""The training-data operators applied to a folder of tables.

Each job is a function ``job(spark, base_dir) -> DataFrame`` that runs one operator over its whole
table and returns a compact result: ids, counts, digests and verdicts instead of whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_dir
from . import bpe, chat, mixing, passages, quality, simhash, token_counts as counting, toxicity, url_rules, vectors, warc

#: Documents that score as much or more count as toxic.
TOXIC = 0.7


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents to keep, by base rules and limits that follow language and source."""
    return quality.judge_quality(read_table(spark, base_dir, "documents"), "doc_id").drop("limits")


def token_digests(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to.

    ``ranks_path`` is a rank file; by default the 50k byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = ranks_path or default_ranks()
    return bpe.encode_texts(read_table(spark, base_dir, "documents"), path, "doc_id", ids=False, decoded=False)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_path`` is a tokenizer's JSON file; by default the 50k byte-level one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = counting.count_tokens(read_table(spark, base_dir, "documents"), path, "doc_id")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def passage_free_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds already."""
    return passages.remove_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels only measure a classifier."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scores = toxicity.score_toxicity(docs, labels, "doc_id", usable=~held_out())
    return scores.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence"
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes that follows the sources' target weights."""
    counts = mixing.copy_counts(read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return counts.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


#: Host, start of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, base_dir: str, rules: tuple[tuple[str, str, str], ...] = URL_RULES) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    table = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), table, "page_id")


def speaker_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as training text, once from each participant's side."""
    return chat.rotate_perspectives(read_table(spark, base_dir, "conversations"))


def nearest_vectors(spark: SparkSession, base_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best matches of every vector whose id is divisible by ``every``, among all others.

    Components are scaled to whole 256ths, so that scores are exact integers.
    """
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = read_table(spark, base_dir, "embeddings").where(F.coalesce(finite, F.lit(False)))
    table = table.select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return vectors.top_k(table, table.where(F.col("id") % every == 0), k)


def archived_pages(spark: SparkSession, base_dir: str, archive: str | None = None, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page to web archives, read them back and describe each capture.

    The archives go to the folder ``archive``, by default a fresh one beside the checkpoints.
    """
    archive = archive or work_dir(spark, "warc")
    warc.write_archive(read_table(spark, base_dir, "pages"), archive, date)
    captures = warc.assemble_captures(warc.read_records(spark, archive, payloads=False))
    page = lambda name: F.regexp_extract(name, ":(-?[0-9]*):", 1).try_cast("long")
    stated = F.regexp_extract("metadata.fields", "payload-length: ([0-9]+)", 1).try_cast("long")
    return captures.select(
        page("transaction").alias("page_id"), F.coalesce("response.payload_bytes", stated).alias("payload_bytes"), "response.payload_digest",
        F.col("response.type").alias("record_type"), page("response.refers_to").alias("refers_to"),
    )
