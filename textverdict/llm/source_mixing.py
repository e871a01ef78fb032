"""Mixing sources to target weights, with a cap on repetition.

Each source gets a share of the whole by its weight, but no more than
``max_epochs`` times its own size; what capped sources leave over is shared out
again by weight (water-filling). A source's documents are then repeated whole as
often as the target allows, and a seeded sample of them once more, cut where the
sum of sizes comes closest to the target.

Only DataFrame functions are used. Counting is done per source and per slice of
the seeded order, so a source with most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textverdict.llm.storage import documents, keeps_columns, stored

WORDS = r"[^\x20\x09-\x0D]+"
#: The seeded order is cut into 2^16 slices; only the slice at a source's cut is sorted.
_SLICE_BITS = 48
_LOWEST_SLICE = -1 << 63 - _SLICE_BITS


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def ticket(seed: int) -> Column:
    """A document's place in the seeded order; equal rows share it."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights that repeat over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.select("source", F.element_at(F.array(*map(F.lit, cycle)), place % len(cycle) + 1).alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, max_epochs: int) -> DataFrame:
    """Columns source, source_size and target (double) for sources of the given sizes.

    A source without a weight, or with none above 0, gets the target 0. If even
    all capped sources together are smaller than the whole, each gets its cap.
    """
    known = (sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
             .select("s.source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
             .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
             .withColumn("full_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight"))))
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), F.col("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = known.withColumn("level", F.when(F.col("weight") > 0, left / open_weight))
    # the first source, in the order of filling up, that stays below its cap sets the level of all after it
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(everything)
    return level.select(
        "source", "source_size",
        F.when(F.col("weight") > 0, F.least("cap", F.coalesce(F.col("weight") * final["level"], "cap")))
        .otherwise(0.0).alias("target"))


def mixing_plan(sized: DataFrame, weights: DataFrame | None, max_epochs: int) -> DataFrame:
    """How often each source's documents are taken: ``whole`` times, and once more up to ticket ``cut``.

    ``sized`` has a row per document with source, size and ticket.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    share = stored(targets(sizes, cyclic_weights(sizes) if weights is None else weights, max_epochs), "targets")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = (share.withColumn("whole", F.floor(epochs).cast("int"))
             .withColumn("goal", (epochs - F.floor(epochs)) * F.col("source_size")))
    slices = (sized.groupBy("source", F.shiftright("ticket", _SLICE_BITS).alias("slice"))
              .agg(F.sum("size").alias("size")))
    upto = Window.partitionBy("source").orderBy("slice")
    same = F.col("c.source").eqNullSafe(F.col("p.source"))
    at_cut = (slices.withColumn("reached", F.sum("size").over(upto)).alias("c").join(share.alias("p"), same)
              .where("reached >= goal").groupBy("p.source")
              .agg(F.min(F.struct("slice", (F.col("reached") - F.col("size")).alias("before"), "goal")).alias("at"))
              .select("source", "at.*"))
    inside = (sized.withColumn("slice", F.shiftright("ticket", _SLICE_BITS)).alias("c")
              .join(at_cut.alias("p"), same & (F.col("c.slice") == F.col("p.slice")))
              .select("p.source", "ticket", "size", "before", "goal"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("ticket"))
    choices = inside.select("source", F.abs(F.col("before") + running - F.col("goal")).alias("off"), "ticket")
    # the last ticket before the slice; the lowest slice has none before it, and a null cut takes nothing
    before = F.when(F.col("slice") > _LOWEST_SLICE, F.shiftleft(F.col("slice").cast("long"), _SLICE_BITS) - 1)
    nothing = at_cut.select("source", F.abs(F.col("before") - F.col("goal")).alias("off"), before.alias("ticket"))
    cuts = (choices.unionByName(nothing).groupBy("source").agg(F.min(F.struct("off", "ticket")).alias("best"))
            .select("source", F.col("best.ticket").alias("cut")))
    return stored(share.alias("s").join(cuts.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left")
                  .select("s.source", "source_size", "target", "whole", "cut"), "mixing")


def with_copies(docs: DataFrame, plan: DataFrame, max_epochs: int) -> DataFrame:
    """Add source_size, target and copies to rows with source and ticket."""
    extra = F.coalesce((F.col("ticket") <= F.col("cut")).cast("int"), F.lit(0))
    names = docs.columns
    return (docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")), "left")
            .select(*[F.col(f"d.`{c}`") for c in names], "source_size", "target",
                    F.least(F.col("whole") + extra, F.lit(max_epochs)).alias("copies")))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              ticket(seed).alias("ticket")), "sizes")


def mix_report(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken and copies.

    Sizes are in words. A null text has size 0, a null source is a source of its
    own, equal rows are taken equally often, and other columns are ignored. The
    same rows and seed give the same mix on any cluster.
    """
    sized = _sized(docs, seed)
    return (with_copies(sized, mixing_plan(sized, weights, max_epochs), max_epochs)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies", "source"))


@keeps_columns
def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it."""
    plan = mixing_plan(_sized(docs, seed), weights, max_epochs)
    mixed = with_copies(docs.withColumn("ticket", ticket(seed)), plan, max_epochs)
    return (mixed.where("copies > 0").withColumn("ticket", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources with weights 1, 2, 3, repeating, each at most three times over."""
    return mix_report(documents(spark, data_dir))


def mixed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_documents(docs)
