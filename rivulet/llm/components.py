"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.io import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node it reaches.

    Roots themselves have no row.  Two steps alternate: every larger neighbour of a node moves to the
    smallest neighbour, then every smaller one does, until only stars are left.  The number
    of rounds grows with the logarithm of the longest path.  Each round's edges are
    written to the shared folder, so a lost executor never costs more than one round.
    """
    stars = materialize(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    before = _state(stars)
    while before[0]:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(smallest, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        moved = small.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = materialize(spark, moved.union(least.select("high", F.col("least").alias("low"))).distinct(),
                            "components")
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
