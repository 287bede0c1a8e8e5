"""Reports over recorded search latencies and index sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import flatten_paragraphs, clean_text, positioned_terms
from ..sources.tables import read_table

GROUP = ["searchType", "version", "executor_instances", "executor_memory"]


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest value whose rank is at least
    ``ceil(p * n)``, ``p`` given in whole percent.

    Values are first counted per ``(group, value)`` (a map-side combined aggregate), so the
    ordered running count only spans a group's distinct values, never all its rows.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wn = Window.partitionBy(*group)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(wn))
    aggs = []
    for name, pct in percents.items():
        need = F.floor((F.col("_n") * F.lit(pct) + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def query_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency summary per search type, version and executor shape: count, mean, exact
    nearest-rank p50 and p95, maximum and number of zero timings."""
    t = read_table(spark, base_dir, "query_timings")
    basic = t.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.avg("elapsedTime").alias("mean_ms"), F.max("elapsedTime").alias("max_ms"),
        F.sum(F.when(F.col("elapsedTime") == 0, 1).otherwise(0)).cast("long").alias("n_zero"),
    )
    pct = nearest_rank_percentiles(t, GROUP, "elapsedTime", {"p50_ms": 50, "p95_ms": 95})
    j = basic.join(pct, [basic[c].eqNullSafe(pct[c]) for c in GROUP]).select(
        *[basic[c] for c in GROUP], "n", "mean_ms", "p50_ms", "p95_ms", "max_ms", "n_zero"
    )
    return j.withColumnRenamed("searchType", "search_type")


QUERY_LATENCY_REPORT_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY searchType, version, executor_instances, executor_memory ORDER BY elapsedTime) AS rn,
         count(*) OVER (PARTITION BY searchType, version, executor_instances, executor_memory) AS cnt
  FROM query_timings
)
SELECT searchType AS search_type, version, executor_instances, executor_memory, count(*) AS n, avg(elapsedTime) AS mean_ms,
       min(elapsedTime) FILTER (WHERE rn >= ceil(cnt * 50 / 100)) AS p50_ms,
       min(elapsedTime) FILTER (WHERE rn >= ceil(cnt * 95 / 100)) AS p95_ms,
       max(elapsedTime) AS max_ms, sum(CASE WHEN elapsedTime = 0 THEN 1 ELSE 0 END)::BIGINT AS n_zero
FROM r GROUP BY 1, 2, 3, 4
"""


def approx_latency_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per search type with Spark's quantile summaries; the
    rank error is at most ``1 / accuracy`` of the group size."""
    t = read_table(spark, base_dir, "query_timings")
    ps = [0.5, 0.9, 0.99]
    g = t.groupBy(F.col("searchType").alias("search_type")).agg(
        F.percentile_approx("elapsedTime", ps, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    return g.select(
        "search_type", F.posexplode("v").alias("i", "value_ms"), "n"
    ).select("search_type", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
             F.col("value_ms").cast("long"), "n")


def approx_distinct_terms(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct indexed terms of the title and page-body indexes.

    Each analysed token goes straight into a HyperLogLog++ sketch (relative standard
    deviation ``rsd``); only the sketches are shuffled, never the vocabulary.
    """
    titles = read_table(spark, base_dir, "titles").where(F.col("page_title").isNotNull()).select(
        F.explode(positioned_terms(clean_text("page_title"))).alias("x")
    )
    pages = read_table(spark, base_dir, "articles").where(F.col("paragraphs").isNotNull()).select(
        F.explode(positioned_terms(flatten_paragraphs("paragraphs"))).alias("x")
    )
    a = titles.agg(F.approx_count_distinct("x.term", rsd).alias("est_terms")).select(F.lit("titles").alias("index"), "est_terms")
    b = pages.agg(F.approx_count_distinct("x.term", rsd).alias("est_terms")).select(F.lit("pages").alias("index"), "est_terms")
    return a.unionByName(b)


def index_document_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, documents and documents with at least one term, for both indexes."""
    titles = read_table(spark, base_dir, "titles")
    tdocs = titles.select("page_id", "page_namespace", "page_title").distinct().where(F.col("page_title").isNotNull())
    t = tdocs.select(F.size(positioned_terms(clean_text("page_title"))).alias("nt"))
    arts = read_table(spark, base_dir, "articles")
    adocs = arts.select("revision_id", "page_id", "paragraphs").distinct().where(F.col("paragraphs").isNotNull())
    a = adocs.select(F.size(positioned_terms(flatten_paragraphs("paragraphs"))).alias("nt"))

    def row(name, rows, docs):
        n_rows = rows.select(F.count(F.lit(1))).scalar()
        return docs.agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum(F.when(F.col("nt") > 0, 1).otherwise(0)).cast("long").alias("n_with_terms")
        ).select(F.lit(name).alias("index"), n_rows.alias("n_rows"), "n_docs", "n_with_terms")

    return row("titles", titles, t).unionByName(row("pages", arts, a))
