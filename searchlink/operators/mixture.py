"""Match probabilities learned without reviewed examples.

Pairs are compared in a few fields, each giving a small whole number, and are taken for a mixture of
matches and non-matches in which fields are independent. Expectation-maximization needs only the
number of pairs for each combination of levels, so the pairs are counted once and every round
works on that small table.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Mixture:
    """The share of matches, and per field the probabilities of its levels from 0 up in either class."""

    share: float
    matches: dict[str, list[float]]
    others: dict[str, list[float]]

    def probability(self, levels: dict[str, int]) -> float:
        """How likely a pair with these ``levels`` is a match."""
        match = self.share * prod(self.matches[f][v] for f, v in levels.items())
        other = (1 - self.share) * prod(self.others[f][v] for f, v in levels.items())
        return match / (match + other) if match + other else 0.0

    def refined(self, counts: list[tuple[dict[str, int], int]]) -> Mixture:
        """The mixture after one more round over ``counts`` of each combination of levels."""
        weighed = [(levels, n * p, n * (1 - p)) for levels, n in counts for p in [self.probability(levels)]]
        total = [sum(w[i] for w in weighed) for i in (1, 2)]

        def shares(old: dict[str, list[float]], i: int) -> dict[str, list[float]]:
            # A class without any pair keeps its probabilities.
            return {f: [sum(w[i] for w in weighed if w[0][f] == v) / total[i - 1] for v in range(len(p))] if total[i - 1] else p for f, p in old.items()}

        return Mixture(total[0] / sum(total) if sum(total) else self.share, shares(self.matches, 1), shares(self.others, 2))


def fit_mixture(pairs: DataFrame, start: Mixture, rounds: int = 20) -> Mixture:
    """Refine ``start`` on all ``pairs``, which have a column of levels for each of its fields."""
    fields = list(start.matches)
    # One row per combination of levels, however many pairs there are.
    counts = [({f: r[f] for f in fields}, r["count"]) for r in pairs.groupBy(*fields).count().orderBy(*fields).collect()]
    mixture = start
    for _ in range(rounds):
        mixture = mixture.refined(counts)
    return mixture


def match_probability(pairs: DataFrame, mixture: Mixture) -> DataFrame:
    """``pairs`` with the probability ``p_match`` that each is a match."""
    score = lambda share, classes: F.lit(share) * prod((F.element_at(F.array(*map(F.lit, p)), F.col(f) + 1) for f, p in classes.items()), start=F.lit(1.0))
    match, other = score(mixture.share, mixture.matches), score(1 - mixture.share, mixture.others)
    return pairs.withColumn("p_match", F.coalesce(F.try_divide(match, match + other), F.lit(0.0)))
