"""Top-k selections.

``top_k_per_group`` filters ``row_number()`` against a literal, which Spark plans as a
``WindowGroupLimit`` in two phases: a partial limit on every map partition before the
shuffle and a final one after it. A group holding a large share of all rows therefore ships
at most ``k`` rows per map partition instead of its whole content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import rank_key

MAX_K = 100
#: Scores this close may be equal once they are rounded.
ROUNDING = 2e-6


def check_k(k: int, max_k: int = MAX_K) -> int:
    if not isinstance(k, int) or k < 1 or k > max_k:
        raise ValueError(f"k must be an integer from 1 to {max_k}, got {k!r}")
    return k


def by_score(score: str = "score", doc: str = "doc") -> list[Column]:
    """Ranking order of hits: score rounded to six decimals descending, then key ascending."""
    return [rank_key(F.col(score)).desc(), F.col(doc).asc_nulls_last()]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= F.lit(k)).withColumn(rank_col, F.col(rank_col).cast("long"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k: a distributed ``TakeOrderedAndProject``, then ranks over the k rows."""
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("long"))
