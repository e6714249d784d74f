"""Mix sources to target weights by capped water-filling.

The mix has a size (a share of all words) and every source a weight.  A source
gives at most ``max_epochs`` times its own words; what it cannot give is shared
among the others by weight until nobody is above its cap.  Each document is
then taken floor(rate) times, and a seeded random part of the source once more,
so that the source's words meet its target to within about one document.

Which documents make up that part is decided without sorting a source: a seeded
hash puts documents into bins, the bins' word counts show in which bin the
target is met, and only that bin is ordered.

Defined cases: a null text has size 0; a null source is a source of its own;
a source without words has target 0; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimatch.llm.common import broadcast_if_small

BINS = 4096


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII blanks."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, mix_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): its words in the mix.

    Sources reach their caps in the order of cap / weight.  With the first i
    sources at their caps, the rest share what is left by weight; the first
    level that no further source exceeds is the solution.  There is one row per
    source, so one task orders them.
    """
    up = Window.orderBy("reach", "source").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    ranked = (
        sources.withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(all_rows) * mix_share
                              - F.coalesce(F.sum("cap").over(up), F.lit(0.0)))
                    / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(up), F.lit(0))))
        .withColumn("first", F.min(F.when(
            F.col("level") <= F.col("reach"), F.struct("reach", "source", "level"))).over(all_rows))
    )
    return ranked.select("source", "source_size", "weight", F.least(
        "cap", F.coalesce(F.col("first.level") * F.col("weight"), F.col("cap"))).alias("target"))


def _code_point_order(source: str) -> Column:
    """Sorts sources by code point, null last (Spark orders strings by their UTF-8 bytes)."""
    return F.col(source).asc_nulls_last()


def cyclic_weights(values: tuple[int, ...] = (3, 1, 2)) -> Callable[[DataFrame], DataFrame]:
    """Weights that repeat over the sources in code-point order."""

    def add(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(_code_point_order("source"))) - 1
        return sources.withColumn("weight", F.element_at(
            F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int")))

    return add


def mix_sources(docs: DataFrame, weights: Callable[[DataFrame], DataFrame] = cyclic_weights(),
                mix_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                column: str = "mix") -> DataFrame:
    """``docs`` with a struct ``column``: the row's words, its source's words and target, and
    ``copies``, which is how often the mix takes the row.

    ``weights`` adds the column ``weight`` to a table with one row per source.
    ``column`` must not be a column of ``docs``; no other name can clash.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select("source", "doc_id", word_count("text").alias("size")).withColumns(
        {"draw": draw, "bin": F.pmod(F.shiftrightunsigned(draw, 32), F.lit(BINS)).cast("int")}
    ).checkpoint()
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("words")).checkpoint()
    sources = weights(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = water_fill(sources, mix_share, max_epochs).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        .alias("rate"),
    ).withColumn("part", (F.col("rate") - F.floor("rate")) * F.col("source_size")).checkpoint()

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    running = bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    cut = (
        running.join(broadcast_if_small(targets), same(running, targets))
        .where((F.col("before") < F.col("part")) & (F.col("before") + F.col("words") >= F.col("part")))
        .select(running["source"], "bin", (F.col("part") - F.col("before")).alias("need"))
    ).checkpoint()
    edge = sized.join(broadcast_if_small(cut), same(sized, cut) & (sized["bin"] == cut["bin"])).select(
        sized["source"], "doc_id", "draw", "size", "need")
    order = Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    # The part ends with the document whose middle still lies within what is needed.
    last = (
        edge.withColumn("sum", F.sum("size").over(order))
        .where(F.col("sum") - F.col("size") / 2 <= F.col("need"))
        .groupBy("source").agg(F.max(F.struct("draw", "doc_id")).alias("last"))
    )
    plan = targets.join(cut.select("source", "bin"), same(targets, cut), "left").select(
        targets["source"], "source_size", "target", "rate", F.col("bin").alias("cut_bin"))
    plan = plan.join(last, same(plan, last), "left").select(F.struct(
        plan["source"], "source_size", "target", "rate", "cut_bin", "last").alias(column)).checkpoint()

    bin_of = F.pmod(F.shiftrightunsigned(draw, 32), F.lit(BINS)).cast("int")
    of = plan[column]
    more = (bin_of < of["cut_bin"]) | (
        (bin_of == of["cut_bin"]) & (F.struct(draw.alias("draw"), "doc_id") <= of["last"]))
    joined = docs.join(broadcast_if_small(plan), docs["source"].eqNullSafe(of["source"]))
    return joined.withColumn(column, F.struct(
        word_count("text").alias("words"), of["source_size"].alias("source_words"),
        of["target"].alias("target_words"),
        (F.floor(of["rate"]) + F.coalesce(more, F.lit(False)).cast("int")).cast("int").alias("copies")))


def repeated(mixed: DataFrame, column: str = "mix") -> DataFrame:
    """The mix itself: every row as often as it is taken, without the struct ``column``."""
    copies = mixed[column]["copies"]
    return mixed.where(copies > 0).withColumn(
        column, F.explode(F.sequence(F.lit(1), copies))).drop(column)
