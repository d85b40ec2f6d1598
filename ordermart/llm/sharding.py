"""Sharding by weighted rendezvous hashing.

Every record key draws a random number for every shard and goes to the shard with the best
weighted draw.  The draw depends on the key and the shard alone, so a shard that is added
takes records only into itself, and one that is removed gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record key.

    Shards receive keys in proportion to their weights; weight 0 receives none.  NULL is a
    key like any other.  Equal keys always share a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"),
                                  F.lit(shard).alias("shard")))
    best = F.least(*draws) if len(draws) > 1 else draws[0]
    return best["shard"]


def assign_shards(documents: DataFrame, key: str, weights: Sequence[float],
                  column: str = "shard") -> DataFrame:
    """``documents`` with the shard of each row; an existing ``column`` is replaced.

    A projection without a shuffle: texts stay where they are.
    """
    return documents.withColumn(column, rendezvous_shard(F.col(key), weights))


def number_within_shards(records: DataFrame, shard: str = "shard", slot: str = "slot",
                         parts_per_shard: int = 1024) -> DataFrame:
    """A gapless position from 0 within each shard, the same in every run.

    No task sees a whole shard.  Equal rows are counted together first, so a row repeated
    without bound is one row here; the distinct rows of a shard are dealt over
    ``parts_per_shard`` parts by their hash, each part is numbered on its own, and the parts'
    sizes give the position at which each starts.  Pass narrow rows (keys and sizes, no
    texts): all columns take part in the order.  ``slot`` must not be an input column.
    """
    columns = records.columns
    part = F.pmod(F.xxhash64(*columns), F.lit(parts_per_shard))
    counted = records.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    counted = stored(counted.withColumn("__part", part), "shard-rows")
    by_shard = Window.partitionBy("__s").orderBy("__p")
    sizes = (counted.groupBy(F.col(shard).alias("__s"), F.col("__part").alias("__p"))
             .agg(F.sum("__copies").alias("__n"))
             .withColumn("__start", F.sum("__n").over(by_shard) - F.col("__n")).drop("__n"))
    within = (Window.partitionBy(shard, "__part").orderBy(*columns)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = counted.withColumn("__end", F.sum("__copies").over(within))
    sizes = stored(sizes, "shard-parts")
    first = F.col("__start") + F.col("__end") - F.col("__copies")
    return (numbered.join(sizes, F.col(shard).eqNullSafe(F.col("__s"))
                          & (F.col("__part") == F.col("__p")))
            .select(*columns, F.explode(F.sequence(first, first + F.col("__copies") - 1))
                    .alias(slot)))
