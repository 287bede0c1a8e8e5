"""Quality rules whose thresholds follow the data.

Instead of fixed cutoffs, each language and source gets its own limits. A quantile sketch of
every signal is built per language and source; the sketches merge into one per language and one
for the corpus, which stand in where a source has too few documents. The limit of a signal lies
a fixed number of half-spreads above (or below) the median of its group, so a group is judged
by its own bulk and unusual documents do not move the limit. Limits join back to the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import WORDS, column_types, staged, texts_beside

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Signal -> (expression over the statistics, least half-spread allowed for). The least
#: half-spread keeps groups whose documents are all alike from rejecting harmless variation.
SIGNALS = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "shout_share": ("n_shouted / n_words", 0.03),
    "repeat_share": ("n_repeat_words / n_words", 0.03),
    "dup_line_share": ("n_dup_lines / n_lines", 0.06),
    "word_length": ("word_chars / n_words", 0.5),
}
#: Signals for which unusually low values count against a document as well.
TWO_SIDED = {"word_length"}

STATS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_shouted long"
)


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered, end = 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def text_statistics(text: str) -> tuple[int, ...]:
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)] if "\n" in text else [text] * bool(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(len(w) > 1 for w in words if w.isupper()),
    )


def document_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the statistics of each whole text (null: empty)."""
    source, text = texts_beside(docs, keep)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in STATS.split(", ")]
        for batch in batches:
            rows = [text_statistics(v.as_py() or "") for v in batch.column(text)]
            cols = list(zip(*rows, strict=True)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(c, pa.int64()) for c in cols)], names=[*keep, *names]
            )

    out = ", ".join([*column_types(docs, keep), STATS])
    return source.mapInArrow(measure, out)


def adaptive_limits(stats: DataFrame, groups: tuple[str, str] = ("lang", "source"), reach: float = 8.0,
                    least_docs: int = 100, sketch_k: int = 4096) -> DataFrame:
    """One row per pair of ``groups`` with ``<signal>_max`` (and ``_min``) limits.

    A sketch per pair is merged into one per first column and one overall; a pair with fewer
    than ``least_docs`` documents takes the limits of the next wider group. The half-spread is
    the distance from the median to the tenth percentile on the quieter side of the signal.
    """
    outer, inner = groups
    fine = stats.groupBy(outer, inner).agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(s, F.lit(sketch_k)).alias(s) for s in SIGNALS)
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(s, F.lit(sketch_k)).alias(s) for s in SIGNALS)]
    fine = staged(fine, "quality-sketches")
    middle = fine.groupBy(outer).agg(*merged)
    whole = middle.agg(*merged)

    def limits(df: DataFrame, *keys: str) -> DataFrame:
        cols: list[Column] = []
        for s, (_, least) in SIGNALS.items():
            mid, low = (F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.5, 0.1))
            spread = F.greatest(mid - low, F.lit(least))
            cols.append((mid + reach * spread).alias(f"{s}_max"))
            if s in TWO_SIDED:
                cols.append((mid - reach * spread).alias(f"{s}_min"))
        return df.select(*keys, F.struct("n", *cols).alias("/".join(["limits", *keys])))

    a, b, c = limits(fine, outer, inner), limits(middle, outer), limits(whole.where("n > 0"))
    enough = lambda col: F.when(F.col(f"`{col}`.n") >= least_docs, F.col(f"`{col}`"))
    top = c.scalar()
    b = b.withColumnRenamed(outer, "wider")
    return (
        a.join(b, F.col(outer).eqNullSafe(F.col("wider")), "left")
        .select(outer, inner, F.coalesce(enough(f"limits/{outer}/{inner}"), enough(f"limits/{outer}"), top).alias("limits"))
    )


def judge_quality(docs: DataFrame, *keep: str, least_words: int = 10, repeat_percent: int = 20, reach: float = 8.0) -> DataFrame:
    """Statistics of each document with ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; ``keep`` names columns to carry. A document
    fails the base rules with fewer than ``least_words`` words or more than ``repeat_percent``
    percent repeated words. The others are kept when no signal passes the adaptive limits of their
    language and source, which are taken from documents that pass the base rules. A null text
    counts as empty, null languages and sources form groups of their own, repeated rows are
    judged one by one, and an empty table gives an empty result.
    """
    carried = list(dict.fromkeys([*keep, "lang", "source"]))
    stats = staged(document_statistics(docs, *carried), "quality-statistics")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    signals = {s: F.coalesce(F.expr(f"try_divide({e.split(' / ')[0]}, {e.split(' / ')[1]})"), F.lit(0.0)) for s, (e, _) in SIGNALS.items()}
    stats = stats.withColumns({**signals, "base_failed": failed})
    limits = adaptive_limits(stats.where(~F.col("base_failed")), reach=reach).toDF("of_lang", "of_source", "limits")
    inside = F.lit(True)
    for s in SIGNALS:
        inside &= F.col(s) <= F.col(f"limits.{s}_max")
        if s in TWO_SIDED:
            inside &= F.col(s) >= F.col(f"limits.{s}_min")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return stats.join(limits, same, "left").select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), *SIGNALS, "limits",
    )
