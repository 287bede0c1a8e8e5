"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies each of its documents should get,
mostly a fraction. Rounding turns fractions into whole copies in pairs: two documents trade word
mass, in a random direction that keeps each expectation, until one of them is whole. The words of
the pair never change, so a source misses its target by one document at most.

Pairs form a reduction tree. Documents of a source are dealt into small groups, each group rounds
all but one document, and those left over meet in the groups of the next level. A source with a
third of all rows merely has more groups. Everything is made of built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import WORD, staged

GROUP = 48


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """``source``, ``rows``, ``source_size`` and ``target`` of each source in ``sizes``.

    Sources in code-point order, null last, take ``weights`` in turn and split ``share`` of all words.
    No target passes ``most_copies`` times its source; what is over goes to the others by weight.
    """
    totals = staged(sizes.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("source_size")), "mix-sources")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = (most_copies * F.col("source_size")).cast("double")
    table = totals.withColumns({"weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")), "cap": cap})
    # Sources fill up in the order of cap per unit of weight; "level" is what a unit has got by then.
    table = table.withColumn("level", F.col("cap") / F.col("weight"))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    words = share * F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    left = words - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    table = table.withColumn("even", left / F.sum("weight").over(onward))
    table = table.withColumn("full", F.col("even") >= F.col("level"))
    # The first source that does not fill up tells what a unit of weight gets from there on.
    unit = F.min(F.when(~F.col("full"), F.struct("level", "even"))).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least(unit["even"] * F.col("weight"), F.col("cap")))
    return table.select("source", "rows", "source_size", target.alias("target"))


def uniform(*cols: Column | str) -> Column:
    """A number in [0, 1) that depends on ``cols`` only, so reruns and retried tasks agree."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def trade(state: Column, item: Column, seed: int) -> Column:
    """Round one more document: the open one and ``item`` trade words until one is whole."""
    a, b = state["open"], item
    rise = F.least(1 - a["part"], b["part"] * b["words"] / a["words"])
    fall = F.least(a["part"], (1 - b["part"]) * b["words"] / a["words"])
    up = uniform(F.lit(seed), a["doc_id"], b["doc_id"], a["size"], b["size"]) * (rise + fall) < fall
    ratio = a["words"] / b["words"]
    # Which of the two ends up whole, and what the other is left with.
    first = F.when(up, 1 - a["part"] <= b["part"] / ratio).otherwise(a["part"] <= (1 - b["part"]) / ratio)
    rest = F.when(
        first, F.when(up, b["part"] - (1 - a["part"]) * ratio).otherwise(b["part"] + a["part"] * ratio)
    ).otherwise(F.when(up, a["part"] + b["part"] / ratio).otherwise(a["part"] - (1 - b["part"]) / ratio))
    whole = F.when(first == up, F.lit(1.0)).otherwise(F.lit(0.0))
    with_part = lambda of, part: F.struct(*(of[c].alias(c) for c in ITEM if c != "part"), part.alias("part"))
    done = with_part(F.when(first, a).otherwise(b), whole)
    still = with_part(F.when(first, b).otherwise(a), F.least(F.greatest(rest, F.lit(0.0)), F.lit(1.0)))
    return F.struct(still.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))


ITEM = ("deal", "doc_id", "size", "rows", "words", "part")


def copy_counts(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_copies: int = 2, seed: int = 7) -> DataFrame:
    """Whole copies for every distinct ``doc_id``, ``source`` and ``size`` in ``docs``.

    Returns these three, ``rows`` (how often the combination occurs), ``source_size``, ``target`` and
    ``copies``. ``size`` counts the words of the text (null: 0). Repeated rows are rounded together and
    get the same number of copies; a document without words gets one; null ids and sources are values
    like any other; an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    targets = staged(source_targets(sizes, weights, share, most_copies), "mix-targets").withColumnRenamed("source", "of")
    items = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("count"))
    items = items.join(targets.withColumnRenamed("rows", "left"), F.col("source").eqNullSafe(F.col("of"))).withColumnRenamed("count", "rows")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    items = staged(items.select(
        "source", "source_size", "target", "left", F.floor(wanted).alias("sure"), F.struct(
            F.xxhash64(F.lit(seed), "doc_id", "size").alias("deal"), "doc_id", "size", "rows",
            (F.col("size") * F.col("rows")).cast("double").alias("words"), (wanted - F.floor(wanted)).alias("part"),
        ).alias("item"),
    ), "mix-items")
    columns = ["source", "source_size", "target", "sure"]
    settled = [items.where("item.part = 0").select(*columns, "item")]
    open_items, most = items.where("item.part > 0"), targets.agg(F.max("rows")).first()[0] or 0
    while most > 1:
        groups = F.ceil(F.col("left") / GROUP)
        group = F.pmod(F.xxhash64(F.lit(most), "item.deal", "item.doc_id"), groups)
        dealt = open_items.groupBy(*columns, groups.alias("left"), group.alias("group")).agg(F.sort_array(F.collect_list("item")).alias("items"))
        start = F.struct(F.element_at("items", 1).alias("open"), F.slice("items", 1, 0).alias("done"))
        rounded = F.aggregate(F.slice("items", 2, F.size("items")), start, lambda state, item: trade(state, item, seed))
        level = staged(dealt.select(*columns, "left", rounded.alias("r")), "mix-level")
        settled.append(level.select(*columns, F.explode("r.done").alias("item")))
        open_items, most = level.select(*columns, "left", F.col("r.open").alias("item")), -(-most // GROUP)
    last = uniform(F.lit(seed), "item.doc_id", "item.size") < F.col("item.part")
    fields = [F.col(f"item.{c}").alias(c) for c in ITEM if c != "part"]
    settled.append(open_items.select(*columns, F.struct(*fields, last.cast("double").alias("part")).alias("item")))
    every = settled[0]
    for part in settled[1:]:
        every = every.union(part)
    return every.select(
        "item.doc_id", "source", "item.size", "item.rows", "source_size", "target", (F.col("sure") + F.col("item.part").cast("long")).alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as :func:`copy_counts` says, and all its columns."""
    counts = copy_counts(docs, **options).select(
        F.col("doc_id").alias("of_doc"), F.col("source").alias("of_source"), F.col("size").alias("of_size"), F.col("copies").alias("of_copies")
    )
    # Columns travel under their positions, so that no name of theirs meets one of the counts.
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    doc_id, source, text = (F.col(f"c{names.index(c)}") for c in ("doc_id", "source", "text"))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    same = doc_id.eqNullSafe(F.col("of_doc")) & source.eqNullSafe(F.col("of_source")) & (size == F.col("of_size"))
    repeated = plain.join(counts.where("of_copies > 0"), same)
    return repeated.withColumn("of_copies", F.explode(F.sequence(F.lit(1), F.col("of_copies")))).select(*plain.columns).toDF(*names)
