"""Jobs over the pages of an edition in another language: learned stems and search through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import UNICODE_TOKEN
from ..operators.index import build_index
from ..operators.stems import learn_stems, stem_search
from ..operators.topk import check_k
from ..sources.tables import read_table, work_dir

DEFAULT_WORD = "dovprazina"


def edition_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "edition_pages").dropDuplicates(["page_id"])


def learned_word_stems(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table of terms and stems learned from the edition's own text, saved and read back."""
    path = f"{out_dir or work_dir(spark, 'learned_word_stems')}/stems"
    stems = learn_stems(edition_pages(spark, base_dir), "page_id", "body")
    stems.repartitionByRange("term").sortWithinPartitions("term").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def edition_word_search(spark: SparkSession, base_dir: str, word: str = DEFAULT_WORD, k: int = 10, stems: DataFrame | None = None) -> DataFrame:
    """The ``k`` pages that best match any form of ``word``, by BM25 over stems.

    ``stems`` may name another table of terms and stems than the learned one.
    """
    check_k(k)
    index = build_index(edition_pages(spark, base_dir), "page_id", "body", UNICODE_TOKEN, stop_words=None, positions=False)
    request = spark.createDataFrame([(0, word)], "qkey long, text string")
    hits = stem_search(index, stems or learned_word_stems(spark, base_dir), request, k)
    return hits.select("rank", F.col("doc").alias("page_id"), "score")


_EDITION_TERMS_SQL = r"""
t AS (SELECT DISTINCT page_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS term FROM edition_pages),
n AS (SELECT term, count(*) AS n_pages FROM t GROUP BY 1),
e AS (
  SELECT x.term AS a, y.term AS b FROM t x JOIN t y USING (page_id) JOIN n nx ON nx.term = x.term JOIN n ny ON ny.term = y.term
  WHERE x.term <> y.term AND length(x.term) >= 5 AND length(y.term) >= 5 AND x.term[1:5] = y.term[1:5]
  GROUP BY x.term, y.term, nx.n_pages, ny.n_pages
  HAVING count(*) >= 2 AND round((count(*) - nx.n_pages * ny.n_pages / (SELECT count(DISTINCT page_id) FROM t)) / (nx.n_pages + ny.n_pages), 6) >= 0.05
),
r AS (SELECT term, term AS other FROM n UNION SELECT r.term, e.b FROM r JOIN e ON e.a = r.other),
s AS (SELECT term, arg_min(other, (length(other), other)) AS stem FROM r GROUP BY term)
"""

LEARNED_WORD_STEMS_SQL = f"WITH RECURSIVE {_EDITION_TERMS_SQL} SELECT term, stem, n_pages FROM s JOIN n USING (term)"

EDITION_WORD_SEARCH_SQL = rf"""
WITH RECURSIVE {_EDITION_TERMS_SQL},
k AS (SELECT page_id, unnest(regexp_extract_all(lower(body), '[\p{{L}}\p{{N}}]+')) AS term FROM (SELECT DISTINCT page_id, body FROM edition_pages)),
d AS (SELECT page_id, count(*) AS dl FROM k GROUP BY 1),
h AS (SELECT page_id, count(*) AS tf FROM k JOIN s USING (term) WHERE stem = (SELECT stem FROM s WHERE term = '{DEFAULT_WORD}') GROUP BY 1),
w AS (SELECT page_id, ln(1 + ((SELECT count(*) FROM d) - (SELECT count(*) FROM h) + 0.5) / ((SELECT count(*) FROM h) + 0.5))
             * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avg(dl) FROM d))) AS score FROM h JOIN d USING (page_id))
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, page_id) AS rank, page_id, score FROM w QUALIFY rank <= 10
"""
