"""Column expressions for cleaning, analysing and deriving match terms from text.

Everything here returns a pyspark ``Column`` built from Spark's built-in functions, so the
work stays inside whole-stage code generation and is planned by Catalyst together with the
rest of a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed by the default analyzer (the classic 33-word English list).
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is",
    "it", "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there",
    "these", "they", "this", "to", "was", "will", "with",
)

# Tokens of cleaned text: only ASCII letters and digits survive cleaning.
ASCII_TOKEN = r"[a-z0-9]+"
# Tokens of raw text in any script: maximal runs of Unicode letters and digits.
UNICODE_TOKEN = r"[\p{L}\p{N}]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Searchable form of a raw title or body.

    Each ``_`` becomes a space, then every character other than an ASCII letter, an ASCII
    digit or whitespace is deleted. Case and whitespace are kept and nothing is trimmed, so
    ``São_Paulo_(city)`` becomes ``So Paulo city``. Null stays null.
    """
    return F.regexp_replace(F.translate(col_of(c), "_", " "), r"[^a-zA-Z0-9\s]", "")


def flatten_paragraphs(c: Column | str) -> Column:
    """Join a paragraph array with single spaces, skipping null elements, then clean it.

    A null array stays null and an empty array gives ``""``.
    """
    arr = col_of(c)
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        clean_text(F.array_join(arr, " "))
    )


def stop_word_array(stop_words: Iterable[str] | None) -> Column:
    words = list(stop_words or ())
    return F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")


def token_array(text: Column | str, pattern: str = ASCII_TOKEN) -> Column:
    """Lower-cased tokens of ``text`` in order: the matches of ``pattern``."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(pattern), 0)


def positioned_terms(
    text: Column | str,
    pattern: str = ASCII_TOKEN,
    stop_words: Iterable[str] | None = ENGLISH_STOP_WORDS,
) -> Column:
    """``array<struct<term, pos>>`` of the tokens of ``text`` left after stop-word removal.

    Positions count every token from 0, so removed stop words leave gaps. Null text gives an
    empty array.
    """
    toks = F.coalesce(token_array(text, pattern), F.array().cast("array<string>"))
    with_pos = F.transform(toks, lambda t, i: F.struct(t.alias("term"), i.alias("pos")))
    words = list(stop_words or ())
    if not words:
        return with_pos
    # A literal IN list becomes a hashed set lookup.
    return F.filter(with_pos, lambda x: ~x["term"].isin(*words))


def stemmed_terms(text: Column | str) -> Column:
    """``positioned_terms`` with every term replaced by its plural-stripped stem."""
    return F.transform(positioned_terms(text), lambda x: F.struct(plural_stem(x["term"]).alias("term"), x["pos"].alias("pos")))


def keyword_term(text: Column | str) -> Column:
    """The whole non-empty text as a single term, case and white space kept."""
    t = col_of(text)
    nothing = F.array().cast("array<struct<term: string, pos: int>>")
    return F.when(F.length(t) > 0, F.array(F.struct(t.alias("term"), F.lit(0).alias("pos")))).otherwise(nothing)


def substrings(token: Column, n: int) -> Column:
    """All substrings of ``token`` with ``n`` characters, in order."""
    starts = F.sequence(F.lit(1), F.length(token) - n + 1)
    return F.when(F.length(token) >= n, F.transform(starts, lambda i: F.substring(token, i, n))).otherwise(F.array().cast("array<string>"))


def ngram_array(token: Column, min_n: int = 2, max_n: int = 5) -> Column:
    """All substrings of ``token`` with length ``min_n`` to ``max_n``."""
    return F.flatten(F.array(*(substrings(token, n) for n in range(min_n, max_n + 1))))


def ngram_terms(text: Column | str) -> Column:
    """Every n-gram inside the tokens of ``text`` as a term, at its token's position."""
    grams = F.transform(
        positioned_terms(text), lambda x: F.transform(ngram_array(x["term"]), lambda g: F.struct(g.alias("term"), x["pos"].alias("pos")))
    )
    return F.flatten(grams)


def fragment_ngrams(text: Column | str, min_n: int = 2, max_n: int = 5) -> Column:
    """The n-grams that a title must hold to contain the typed ``text``: a short run of letters and
    digits itself, or every longest n-gram of a longer run. Shorter runs ask for nothing."""
    return F.flatten(F.transform(
        token_array(text), lambda t: F.when(F.length(t) > max_n, substrings(t, max_n)).otherwise(F.filter(F.array(t), lambda x: F.length(x) >= min_n))
    ))


def link_terms(
    name: Column | str,
    min_length: int = 4,
    lower: bool = False,
    stop_words: Iterable[str] | None = None,
) -> Column:
    """Match keys of a name: its single-space-separated pieces stripped to ASCII letters and
    digits, kept when at least ``min_length`` characters long, in order and with repeats.

    ``New York`` gives ``[York]``; ``Winston-Salem`` gives ``[WinstonSalem]``. A null name
    gives null. With ``lower`` the pieces are lower-cased, and ``stop_words`` (compared
    lower-case) are then dropped.
    """
    pieces = F.transform(
        F.split(col_of(name), " ", -1), lambda p: F.regexp_replace(p, r"[^A-Za-z0-9]", "")
    )
    if lower:
        pieces = F.transform(pieces, lambda p: F.lower(p))
    kept = F.filter(pieces, lambda p: F.length(p) >= min_length)
    words = list(stop_words or ())
    if words:
        stops = stop_word_array(words)
        kept = F.filter(kept, lambda p: ~F.array_contains(stops, F.lower(p)))
    return kept


def distinct_sorted(arr: Column) -> Column:
    """Distinct elements in ascending order; the canonical form of a term set."""
    return F.array_sort(F.array_distinct(arr))


def term_set_key(arr: Column) -> Column:
    """A string key identifying a term set (terms hold no spaces)."""
    return F.array_join(distinct_sorted(arr), " ")


def plural_stem(term: Column | str) -> Column:
    """Plural-stripping stem of a lower-case term (first rule that applies):

    ``-ies`` (not ``-eies``/``-aies``) becomes ``-y``; ``-es`` (not ``-aes``/``-ees``/``-oes``)
    drops the ``s``; ``-s`` (not ``-us``/``-ss``) drops the ``s``; otherwise unchanged.
    """
    t = col_of(term)
    without_last = F.substring(t, F.lit(1), F.length(t) - 1)
    return (
        F.when(
            t.endswith("ies") & ~t.endswith("eies") & ~t.endswith("aies"),
            F.concat(F.substring(t, F.lit(1), F.length(t) - 3), F.lit("y")),
        )
        .when(
            t.endswith("es") & ~t.endswith("aes") & ~t.endswith("ees") & ~t.endswith("oes"),
            without_last,
        )
        .when(t.endswith("s") & ~t.endswith("us") & ~t.endswith("ss"), without_last)
        .otherwise(t)
    )
