"""Allow and block rules for URLs, matched through cascades of Bloom filters instead of joins.

A rule names a host and the start of a path and covers all subdomains. The first filter of a cascade
holds the listed rules; the second holds whatever keys of the corpus pass the first by mistake; the
third the listed rules that pass the second, and so on until no mistake is left. As the filters are
built against every key that the corpus can ask for, the answers are exact for that corpus, and a
URL is judged where it stands by looking up a few bits. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged

HASHES = 6
BITS_PER_KEY = 10
#: A filter of more bits is refused: it travels whole to every task.
MOST_BITS = 1 << 26


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path without query or fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.substr(rest, F.char_length(host) + 1)


def labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def keys_of(host: Column, path: Column, shapes: Column) -> Column:
    """Every rule that could cover a URL: host endings joined with path beginnings.

    ``shapes`` lists the numbers of host labels and path characters that rules have, so the number
    of keys depends on the rules and not on how long a URL is.
    """
    fits = F.filter(shapes, lambda s: (s["labels"] <= labels(host)) & (s["chars"] <= F.char_length(path)) & (host != ""))
    return F.transform(fits, lambda s: F.concat(ending(host, s["labels"]), F.substr(path, F.lit(1), s["chars"])))


def ending(host: Column, n: Column) -> Column:
    """The last ``n`` labels of a host."""
    parts = F.split(host, r"\.")
    return F.array_join(F.slice(parts, F.size(parts) - n + 1, n), ".")


def bit(key: Column, i: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits))


def bloom_filter(keys: DataFrame, count: int) -> tuple[DataFrame, int]:
    """A one-row table with the words of a filter over ``keys(key)``, and its number of bits."""
    bits = 64 * max(1, -(-BITS_PER_KEY * count // 64))
    if bits > MOST_BITS:
        raise ValueError(f"a filter for {count} keys takes {bits} bits, more than {MOST_BITS}: judge the list in parts, such as by top-level domain")
    set_bits = keys.select(F.explode(F.array(*(bit(F.col("key"), i, bits) for i in range(HASHES)))).alias("bit"))
    word = F.floor(F.col("bit") / 64).alias("word")
    words = set_bits.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    all_words = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    rows = all_words.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
    return staged(rows.select(F.col("w.bits").alias("words")), "url-filter"), bits


def passes(key: Column, words: Column, bits: int) -> Column:
    """Whether all bits of ``key`` are set in a filter."""
    found = F.lit(True)
    for i in range(HASHES):
        at = bit(key, i, bits)
        found &= F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
    return found


class Cascade:
    """Exact membership of the corpus's keys in a list, as alternating Bloom filters."""

    def __init__(self, name: str, listed: DataFrame, universe: DataFrame):
        """``listed(key)`` against ``universe(key)``, which holds every key that will be asked for."""
        self.name = name
        inside = staged(listed.select("key").distinct(), "url-listed")
        outside, self.levels = None, []
        while (count := inside.count()):
            words, bits = bloom_filter(inside, count)
            self.levels.append((words, bits))
            others = universe.join(inside, "key", "left_anti") if outside is None else outside
            mistaken = staged(others.where(passes(F.col("key"), words.scalar(), bits)).distinct(), "url-mistaken")
            inside, outside = mistaken, inside

    def beside(self, df: DataFrame) -> DataFrame:
        """``df`` with the filters as columns, where :meth:`holds` looks for them."""
        return df.withColumns({f"{self.name}{i}": words.scalar() for i, (words, _) in enumerate(self.levels)})

    def holds(self, key: Column) -> Column:
        """Passing an odd number of filters before the first refusal (or the end) means listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(passes(key, F.col(f"{self.name}{i}"), self.levels[i][1]), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, *keep: str, otherwise: str = "allow") -> DataFrame:
    """The columns ``keep`` with ``host``, ``path``, ``rule`` and ``verdict`` of every row's ``url``.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (allow or block). The longest rule that covers
    a URL decides; of equally long ones the first in code-point order, and of a rule listed with both
    verdicts the block. A URL on neither list gets ``otherwise`` and a null rule. A null URL, or one
    without ``://``, has an empty host and path and fits no rule; repeated rows are judged alike; with
    no rules every URL gets ``otherwise``; an empty table stays empty.
    """
    rules = staged(rules.select(F.concat("host", "path").alias("key"), labels(F.col("host")).alias("labels"), F.char_length("path").alias("chars"), "verdict"), "url-rules")
    shapes = staged(rules.agg(F.collect_set(F.struct("labels", "chars")).alias("shapes")), "url-shapes")
    host, path = host_and_path(F.col("url"))
    urls = pages.select(*(F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("shapes", shapes.scalar()).withColumn("keys", keys_of(F.col("host"), F.col("path"), F.col("shapes")))
    universe = staged(urls.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    allow, block = (Cascade(v, rules.where(F.col("verdict") == v), universe) for v in ("allow", "block"))
    found = F.filter("keys", lambda k: allow.holds(k) | block.holds(k))
    best = F.array_min(F.transform(found, lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key"))))
    judged = block.beside(allow.beside(urls)).withColumn("rule", best["key"])
    verdict = F.when(F.col("rule").isNull(), otherwise).when(block.holds(F.col("rule")), "block").otherwise("allow")
    return judged.select(*(F.col(f"keep{i}").alias(c) for i, c in enumerate(keep)), "host", "path", "rule", verdict.alias("verdict"))
