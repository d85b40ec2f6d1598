"""Connected components of a table of links, by alternating star contractions.

Every step replaces links by links to a smaller neighbour, so a component shrinks to a star
around its smallest member in a logarithmic number of steps, whatever its shape.  Links stay in
tables; members with very many links are handled by partial sums and splittable joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``a, b`` -> ``id, component``, the smallest id reachable, for every id with a link.

    Repeated links, links in both directions and links to oneself are fine.
    """
    links = stored(_down(links, "a", "b").distinct(), "links")
    before = None
    while True:
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"),
                                                            F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Every larger neighbour is linked to the smallest one around ...
        links = stored(_down(both.where("b > a").join(lowest, "a"), "b", "low").distinct(), "links")
        # ... and so are all smaller neighbours and oneself.
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a")
        links = stored(_down(smaller, "b", "low").unionAll(_down(lowest, "a", "low")).distinct(),
                       "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
                          ).first()
        if state == before:
            break
        before = state
    ids = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ids.unionAll(links.select("b", "b").distinct().toDF("id", "component"))


def _down(links: DataFrame, a: str, b: str) -> DataFrame:
    """Links from the larger to the smaller end, without those to oneself."""
    return (links.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
