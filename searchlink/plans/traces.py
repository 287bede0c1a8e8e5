"""Jobs that trace text between pages: titles mentioned in bodies, and the sources of republished pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import flatten_paragraphs, token_array
from ..operators.containment import best_sources
from ..operators.mentions import find_mentions
from ..operators.minhash import shingles
from ..sources.tables import read_table, stored
from .pages import distinct_revisions
from .titles import title_documents


def current_bodies(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """``page_id, revision_id, tokens`` of each page's current revision; tokens are null without paragraphs."""
    newest = F.max_by(F.struct("revision_id", "paragraphs"), F.struct("revised_at", "revision_id"))
    current = read_table(spark, base_dir, table).groupBy("page_id").agg(newest.alias("c"))
    return current.select("page_id", "c.revision_id", token_array(flatten_paragraphs("c.paragraphs")).alias("tokens"))


def page_title_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between pages: how often and where first a page's body mentions another page's title.

    Titles of one word are ordinary words and don't count. Pages of equal titles share their mentions,
    which go to the smallest id.
    """
    tokens = title_documents(spark, base_dir).where(F.col("page_namespace") == 0).select("page_id", token_array("clean_title").alias("tokens"))
    named = tokens.where(F.size("tokens") >= 2).groupBy(F.array_join("tokens", " ").alias("phrase")).agg(F.min("page_id").alias("target_id"))
    named = stored(named, "title-phrases")
    bodies = stored(current_bodies(spark, base_dir, "articles").where(F.size("tokens") >= 2).select(F.col("page_id").alias("doc"), "tokens"), "page-tokens")
    links = find_mentions(bodies, named.select("phrase")).join(named, "phrase").where(F.col("target_id") != F.col("doc"))
    return links.groupBy(F.col("doc").alias("page_id"), "target_id").agg(F.count(F.lit(1)).alias("n_mentions"), F.min("start").cast("int").alias("first_pos"))


PAGE_TITLE_MENTIONS_SQL = r"""
WITH n AS (
  SELECT regexp_extract_all(lower(regexp_replace(replace(page_title, '_', ' '), '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), '[a-z0-9]+') AS t, min(page_id) AS target_id
  FROM titles WHERE page_namespace = 0 AND page_title IS NOT NULL GROUP BY 1 HAVING len(t) >= 2
),
c AS (SELECT page_id, arg_max({'p': paragraphs}, (revised_at, revision_id)).p AS p FROM articles GROUP BY 1),
b AS (
  SELECT page_id, regexp_extract_all(lower(regexp_replace(replace(array_to_string(list_filter(p, lambda x: x IS NOT NULL), ' '), '_', ' '),
                                     '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), '[a-z0-9]+') AS t FROM c WHERE p IS NOT NULL
),
s AS (SELECT page_id, unnest(t) AS word, unnest(range(len(t))) AS pos FROM b),
m AS (SELECT s.page_id, target_id, pos AS a, pos + len(n.t) AS z FROM s JOIN n ON n.t[1] = word JOIN b USING (page_id) WHERE b.t[pos + 1 : pos + len(n.t)] = n.t),
o AS (SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM m l WHERE l.page_id = m.page_id AND l.a <= m.a AND l.z >= m.z AND l.z - l.a > m.z - m.a))
SELECT page_id, target_id, count(*) AS n_mentions, CAST(min(a) AS INTEGER) AS first_pos FROM o WHERE target_id <> page_id GROUP BY 1, 2
"""


def mirror_page_sources(spark: SparkSession, base_dir: str, parts: int = 5) -> DataFrame:
    """The encyclopedia revision that each page of the mirror was taken from, and how much of it.

    ``share`` is the share of the page's runs of five words that the revision has too. One in ``parts``
    must be shared, as stock phrases recur everywhere; the earliest of equally good revisions is named.
    """
    # The shingles get a column of their own; inside the hash expression they would be cut again for every one.
    hashes = F.transform("cut", lambda s: F.xxhash64(s)).alias("hashes")
    cut = F.coalesce(shingles(F.col("tokens")), F.array().cast("array<string>"))
    mirror = current_bodies(spark, base_dir, "mirror_articles").withColumn("cut", cut)
    mirror = stored(mirror.select(F.col("page_id").alias("doc"), "revision_id", hashes), "mirror-shingles")
    revisions = distinct_revisions(spark, base_dir, "page_id", "revision_id", "revised_at", "paragraphs").where(F.col("paragraphs").isNotNull())
    revisions = revisions.select(F.struct("revised_at", "revision_id", "page_id").alias("source"), token_array(flatten_paragraphs("paragraphs")).alias("tokens"))
    found = best_sources(mirror.select("doc", "hashes"), revisions.withColumn("cut", cut).select("source", hashes), parts)
    pages = mirror.select("doc", "revision_id", F.size("hashes").cast("long").alias("n_shingles"))
    return pages.join(found, "doc", "left").select(
        F.col("doc").alias("page_id"), "revision_id", "n_shingles", F.col("source.page_id").alias("source_page_id"),
        F.col("source.revision_id").alias("source_revision_id"), (F.col("shared") / F.col("n_shingles")).alias("share"),
    )


def _shingles_sql(table: str) -> str:
    return rf"""
SELECT page_id, revision_id, revised_at, list_distinct(list_transform(range(len(t) - 4), lambda i: array_to_string(t[i + 1 : i + 5], ' '))) AS s FROM (
  SELECT page_id, revision_id, revised_at, coalesce(regexp_extract_all(lower(regexp_replace(replace(array_to_string(list_filter(paragraphs, lambda x: x IS NOT NULL), ' '), '_', ' '),
         '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), '[a-z0-9]+'), []) AS t
  FROM (SELECT DISTINCT page_id, revision_id, revised_at, paragraphs FROM {table}))"""


MIRROR_PAGE_SOURCES_SQL = rf"""
WITH m AS ({_shingles_sql('mirror_articles')} QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revised_at DESC, revision_id DESC) = 1),
a AS ({_shingles_sql('articles')}),
x AS (SELECT page_id, unnest(s) AS w FROM m), y AS (SELECT page_id AS source, revision_id, revised_at, unnest(s) AS w FROM a),
p AS (SELECT x.page_id, source, y.revision_id, revised_at, count(*) AS shared FROM x JOIN y USING (w) GROUP BY ALL),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY shared DESC, revised_at, revision_id) = 1)
SELECT m.page_id, m.revision_id, len(s) AS n_shingles, source AS source_page_id, b.revision_id AS source_revision_id, shared / len(s) AS share
FROM m LEFT JOIN b ON b.page_id = m.page_id AND 5 * shared >= len(s)
"""
