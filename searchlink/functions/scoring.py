"""Relevance formulas as column expressions.

BM25 uses the non-negative idf ``ln(1 + (N - df + 0.5) / (df + 0.5))`` with ``k1 = 1.2`` and
``b = 0.75`` by default. Classic similarity is ``sqrt(tf) * (1 + ln((N + 1) / (df + 1))) /
sqrt(dl)``. Scores are ranked after rounding to six decimals so that ties do not depend on the
order in which floating-point sums were taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def bm25_idf(df, n_docs) -> Column:
    df, n = _c(df).cast("double"), _c(n_docs).cast("double")
    return F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))


def bm25_tf(tf, dl, avgdl, k1: float = K1, b: float = B) -> Column:
    tf, dl, avgdl = _c(tf).cast("double"), _c(dl).cast("double"), _c(avgdl).cast("double")
    return tf * F.lit(k1 + 1.0) / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / avgdl))


def bm25(tf, dl, df, n_docs, avgdl, k1: float = K1, b: float = B) -> Column:
    return bm25_idf(df, n_docs) * bm25_tf(tf, dl, avgdl, k1, b)


def tfidf(tf, dl, df, n_docs, omit_norms: bool = False) -> Column:
    tf, df, n = _c(tf).cast("double"), _c(df).cast("double"), _c(n_docs).cast("double")
    score = F.sqrt(tf) * (F.lit(1.0) + F.log((n + F.lit(1.0)) / (df + F.lit(1.0))))
    return score if omit_norms else score / F.sqrt(_c(dl).cast("double"))


def rank_key(score) -> Column:
    """The value hits are ordered by: the score rounded to six decimals."""
    return F.round(_c(score), SCORE_DECIMALS)
