"""Mixing document sources to target weights by pivotal dependent rounding.

A source's target asks for a fractional number of copies of each of its
documents.  Whole copies are taken as they are.  The fractions are rounded in
pairs: two documents trade words at random, in fair proportion, until one of
them is taken or left out entirely, and the other goes on with what remains.
The words of a source therefore add up to its target after every step, and each
document keeps its expected number of copies.

Pairs are first formed inside small blocks; the one undecided document of each
block moves up a tree of blocks until each source has one left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.tables import corpus_table, stored
from lectern.llm.words import piece_count, pieces

BLOCK = 64  # undecided documents settled in one group


def source_targets(sizes: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, source_size``.

    All targets together make ``share`` times all sizes, dealt by ``weight``
    (an expression over ``source`` and ``rank``, its place in code-point order
    from 0, NULL last).  No target exceeds ``most`` times its source's size;
    the excess is dealt again by weight among the others.  One row per source
    is ranked in one task.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * float(most))
    # Sources reach their limits in the order of limit to weight.  Supposing that
    # all before a source are at their limits gives a level of words per weight;
    # the true level is the highest of these.
    order = Window.orderBy(F.col("limit") / F.nullif("weight", F.lit(0.0)), "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.nullif(
                 F.sum("weight").over(after), F.lit(0.0))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.lit(0.0))
                    .alias("target")))


def _settle(state: Column, other: Column) -> Column:
    """Trade words between the undecided document of ``state`` and ``other``."""
    one, words = state["open"], state["open"]["words"] + other["words"]
    room, other_room = one["weight"] - one["words"], other["weight"] - other["words"]
    up, down = F.least(room, other["words"]), F.least(one["words"], other_room)
    chance = F.shiftrightunsigned(F.xxhash64(one["tie"], other["tie"]), 11) / float(1 << 53)
    rises = chance * (up + down) < down
    first = F.when(rises, room <= other["words"]).otherwise(one["words"] <= other_room)
    taken = rises == first
    settled = F.when(first, one).otherwise(other)
    rest = words - F.when(taken, settled["weight"]).otherwise(0.0)
    return F.struct(F.when(first, other).otherwise(one).withField("words", rest).alias("open"),
                    F.concat(state["settled"], F.array(settled.withField("taken", taken)))
                    .alias("settled"))


def round_shares(units: DataFrame) -> DataFrame:
    """Decide which units are taken so that each source keeps its words.

    ``units`` has ``source, unit`` (a struct that identifies the unit),
    ``weight`` (its words, above 0) and ``part``, the expected share of it that
    is taken, in 0..1.  Returns ``source, unit, taken``.  What a source takes
    differs from what is due by at most half of the one unit left at the end.
    The same units give the same result, however they are partitioned.
    """
    blocks = stored(units.groupBy(F.col("source").alias("of")).agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks")), "mix")
    tie = F.xxhash64("source", "unit")
    item = F.struct((-F.col("weight")).alias("order"), tie.alias("tie"), "unit", "weight",
                    (F.col("weight") * F.col("part")).alias("words"), F.lit(False).alias("taken"))
    level = units.join(blocks, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", F.pmod(tie, "blocks").alias("node"), item.alias("item"))
    width = blocks.agg(F.max("blocks")).first()[0] or 0
    settled = []
    while True:
        items = F.col("items")
        start = F.struct(items[0].alias("open"), F.slice(items, 1, 0).alias("settled"))
        nodes = stored(level.groupBy("source", "node")
                       .agg(F.sort_array(F.collect_list("item")).alias("items"))
                       .select("source", "node", F.aggregate(
                           F.slice(items, 2, F.size(items)), start, _settle).alias("state")), "mix")
        settled.append(nodes.select("source", F.explode("state.settled").alias("item")))
        if width <= 1:
            break
        width = -(-width // BLOCK)
        level = nodes.select("source", F.floor(F.col("node") / BLOCK).alias("node"),
                             F.col("state.open").alias("item"))
    last = F.col("state.open")
    settled.append(nodes.select("source", last.withField(
        "taken", last["words"] * 2 >= last["weight"]).alias("item")))
    return reduce(DataFrame.union, settled).select("source", "item.unit", "item.taken")


def mix_copies(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0,
               id_col: str = "doc_id", source_col: str = "source",
               text_col: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Returns ``source, id, size, rows, source_size, target, copies`` for each
    distinct source, id and size in words; ``rows`` is how many rows of
    ``docs`` that is, all of which share one decision.  ``copies`` is the
    source's target over its size, rounded up or down, so never above ``most``
    rounded up.  Documents without words (NULL texts too) get the lower number.
    A NULL source is a source of its own; an empty table gives no rows.  See
    ``source_targets`` for ``weight``, ``share`` and ``most``.
    """
    size = piece_count(pieces(F.col(text_col)))
    units = stored(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                               size.alias("size"))
                   .groupBy("source", "id", "size").agg(F.count("*").alias("rows")), "mix")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = stored(source_targets(sizes, weight, share, most)
                     .withColumnRenamed("source", "of")
                     .withColumn("rate", F.coalesce(
                         F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))), "mix")
    of_source = F.col("source").eqNullSafe(F.col("of"))
    part = F.col("rate") - F.floor("rate")
    due = units.join(targets, of_source).withColumn("part", part)
    rounded = (F.col("size") > 0) & (F.col("part") > 0)
    taken = round_shares(due.where(rounded).select(
        "source", F.struct("id", "size", "rows").alias("unit"),
        (F.col("size") * F.col("rows")).cast("double").alias("weight"), "part"))
    extra = taken.select("source", "unit.*", F.col("taken").cast("int").alias("extra")).union(
        due.where(~rounded).select("source", "id", "size", "rows", F.lit(0)))
    return extra.join(targets, of_source).select(
        "source", "id", "size", "rows", "source_size", "target",
        (F.floor("rate") + F.col("extra")).alias("copies"))


def mixed_documents(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0,
                    id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text") -> DataFrame:
    """The mix itself: every taken row as often as it is taken.

    Keeps all columns and adds ``copy``, numbered from 1 (a column of that name
    is replaced).
    """
    copies = mix_copies(docs, weight, share, most, id_col, source_col, text_col).where("copies > 0")
    decided = copies.select(F.struct("source", "id").alias("of_row"), F.col("size").alias("of_size"),
                            "copies")
    # Counted before the join, which would otherwise count again for each comparison.
    rows = docs.select(F.struct(*docs.columns).alias("row"),
                       F.struct(F.col(source_col).alias("source"), F.col(id_col).alias("id"))
                       .alias("key"), piece_count(pieces(F.col(text_col))).alias("size"))
    times = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return (rows.join(decided, (F.col("key") == F.col("of_row")) & (F.col("size") == F.col("of_size")))
            .select("row", F.explode(times).alias("copy"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], "copy"))


def weight_by_rank(*weights: float) -> Column:
    """Weights dealt to the ranked sources in turn, starting over after the last."""
    return F.element_at(F.array(*map(F.lit, weights)),
                        (F.col("rank") % len(weights) + 1).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of 150% of all words takes of each document, sources weighing 3, 1, 2."""
    copies = mix_copies(corpus_table(spark, data_dir, "documents"), weight_by_rank(3, 1, 2))
    return (copies.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))
