"""Mixing sources to target weights by Pareto order sampling.

Each source is given a target number of words.  A document is expected to appear in the mix
some number of times: the whole part of that number is certain, the rest is its chance of one
more copy.  Those last copies are drawn by Pareto order sampling: documents are ranked by the
odds of a random number divided by the odds of their chance, and the first ones are taken
until the source has its words.  The sample has a fixed size, measured in words, although
chances differ from document to document.

Two small tables of one row per source steer everything, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import stored

#: Rank keys are summed in so many steps; only the step in which a source fills is sorted.
RANK_STEPS = 1 << 16
#: Documents of this many words have a middling preference; shorter ones are repeated less.
MIDDLING_WORDS = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Adds ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, get the given weights in turn and share the total
    size by weight.  No target exceeds ``max_copies`` times its source's size; what is cut off
    is shared among the others by weight, again and again until none is above.  That end
    state is computed directly: sources are cut in the order of limit to weight, and the first
    that needs no cut sets the words per weight (``level``) of all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "turn")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1)
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(earlier),
                                                                 F.lit(0.0)))
             / F.sum("weight").over(later))
    return (sizes.withColumn("turn", F.row_number().over(by_name))
            .withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("ratio"), F.col("level")),
                                         ignorenulls=True).over(everywhere))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"),
                                                              F.col("limit"))))
            .drop("turn", "weight", "limit", "ratio", "level"))


def sampling_frame(documents: DataFrame, keep: Sequence[str | Column] = ("doc_id",),
                   seed: int = 0) -> DataFrame:
    """The rows that the mix is planned on: source, size, preference and luck, besides ``keep``.

    ``preference`` (0 to 1000) rises with the length, so that fragments are repeated less than
    full documents of the same source.  ``luck`` is a random number fixed by ``doc_id``,
    ``text`` and the seed: reruns agree.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed)), 11)
    return (documents.select(*keep, "source", word_count(F.col("text")).alias("size"),
                             ((bits + F.lit(0.5)) / F.lit(float(1 << 53))).alias("luck"))
            .withColumn("preference",
                        F.floor(F.col("size") * 1000 / (F.col("size") + MIDDLING_WORDS))))


def plan_mix(frame: DataFrame, weights: Sequence[float] = (1, 2, 3),
             max_copies: int = 3) -> DataFrame:
    """One row per source: its size, target, and the rank at which its sample is full."""
    sums = frame.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size") * F.col("preference")).alias("liked"))
    sources = (source_targets(sums, weights, max_copies)
               .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
               .withColumn("mean", F.coalesce(F.try_divide("liked", "source_size"), F.lit(0.0)))
               .withColumn("spread", F.least("rate", F.lit(float(max_copies)) - F.col("rate")))
               .drop("liked"))
    sources = stored(sources, "mix-sources")

    ranked = stored(_ranked(frame, sources)
                    .withColumn("step", F.floor(F.col("rank") * RANK_STEPS))
                    .select("source", "size", "whole", "rank", "step"), "mix-ranks")
    certain = ranked.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    wanted = stored(_with_source(sources, certain)
                    .select("source", (F.col("target") - F.col("certain")).alias("wanted")),
                    "mix-wanted")
    drawable = ranked.where("rank < 1")

    # The step of rank keys in which the source reaches its words, and the words before it.
    by_step = Window.partitionBy("source").orderBy("step")
    steps = (drawable.groupBy("source", "step").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(by_step) - F.col("words")))
    last_step = Window.partitionBy("source").orderBy(F.desc("step"))
    filling = stored(_with_source(steps, wanted).where("before <= wanted")
                     .withColumn("n", F.row_number().over(last_step)).where("n = 1")
                     .select("source", F.col("step").alias("fills"), "before", "wanted"),
                     "mix-steps")
    in_order = (Window.partitionBy("source").orderBy("rank", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    full = (_with_source(drawable, filling).where("step = fills")
            .withColumn("reached", F.col("before") + F.sum("size").over(in_order))
            .groupBy("source")
            .agg(F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("wanted"),
                              F.col("rank"))).alias("last_rank"),
                 F.min(F.col("fills") / RANK_STEPS).alias("step_start")))
    # Where not even the step's first document fits, all those of the steps before it do.
    return stored(_with_source(sources, full, "left").withColumn(
        "last_rank", F.coalesce("last_rank", "step_start", F.lit(-1.0))).drop("step_start"),
        "mix-plan")


def _with_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of a table of one row per source; NULL is a source."""
    table = table.withColumnRenamed("source", "__source")
    return rows.join(table, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def _ranked(frame: DataFrame, sources: DataFrame) -> DataFrame:
    """``frame`` with its source's figures, the certain copies and the Pareto rank.

    The rank is odds(luck) / odds(chance), brought from 0..infinity to 0..1.  A document
    without a chance of a further copy has rank 1 and is never drawn.
    """
    expected = F.greatest(F.lit(0.0), F.col("rate") + F.col("spread")
                          * (F.col("preference") - F.col("mean")) / 1000)
    against = F.col("luck") * (1 - F.col("chance"))
    return (_with_source(frame, sources)
            .withColumn("expected", expected)
            .withColumn("whole", F.floor("expected"))
            .withColumn("chance", F.col("expected") - F.col("whole"))
            .withColumn("rank", F.when(F.col("chance") > 0, against
                                       / (against + (1 - F.col("luck")) * F.col("chance")))
                        .otherwise(F.lit(1.0)))
            .drop("expected", "chance"))


def copies_in_mix(frame: DataFrame, plan: DataFrame) -> DataFrame:
    """``frame`` with ``source_size``, ``target`` and ``copies``, the times each row is taken.

    Rows of equal key and text share their luck, so they are drawn together or not at all.
    Rows without words are expected as often as others but weigh nothing.
    """
    drawn = (F.col("rank") < 1) & (F.col("rank") <= F.col("last_rank"))
    return (_ranked(frame, plan).withColumn("copies", F.col("whole") + drawn.cast("long"))
            .drop("rate", "mean", "spread", "last_rank", "whole", "rank", "luck", "preference"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3,
                seed: int = 0) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, possibly not at all.

    Any columns are kept as they are; ``doc_id``, ``text`` and ``source`` are needed.  An empty
    table gives an empty mix.
    """
    plan = plan_mix(stored(sampling_frame(documents, seed=seed), "mix-frame"), weights, max_copies)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("__row")
    taken = copies_in_mix(sampling_frame(documents, [row], seed), plan).where("copies > 0")
    return (taken.select("__row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("__row.*"))
