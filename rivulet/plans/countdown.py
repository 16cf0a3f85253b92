"""The count-down feedback loop over ``countdown_seeds``.

The loop subtracts one from a value, always at least once, and feeds results
above zero back in.  For this step the whole trace of a seed is known up
front: seed ``s >= 1`` yields ``s - 1, s - 2, ..., 0`` and seed ``s <= 0`` yields
``s - 1`` once.  So the jobs generate each trace in a single
pass, with no round per loop step and no limit on depth;
:func:`rivulet.operators.iteration.iterate` runs the general loop for steps
without such a closed form, and the tests check that both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.transforms import count_up
from rivulet.sources.tables import read_table


def countdown_steps(seed):
    """Number of steps a seed takes before it leaves the loop."""
    return F.greatest(seed, F.lit(1)).cast("bigint")


def iterate_countdown_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every step of every seed's count-down: seed id, step number and value after it."""
    seeds = read_table(spark, base_dir, "countdown_seeds").where(F.col("seed").isNotNull())
    steps = count_up(seeds, countdown_steps(F.col("seed")), "step")
    return steps.select("seed_id", F.col("step").cast("int").alias("step"),
                        (F.col("seed") - F.col("step")).alias("value"))


ITERATE_COUNTDOWN_TRACE_SQL = """
WITH RECURSIVE r(seed_id, step, value) AS (
  SELECT seed_id, 1, seed - 1 FROM countdown_seeds WHERE seed IS NOT NULL
  UNION ALL
  SELECT seed_id, step + 1, value - 1 FROM r WHERE value > 0)
SELECT seed_id, CAST(step AS INTEGER) AS step, value FROM r
"""


def iterate_countdown_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The value that leaves the loop for each seed, with the number of steps taken."""
    seeds = read_table(spark, base_dir, "countdown_seeds").where(F.col("seed").isNotNull())
    steps = countdown_steps(F.col("seed"))
    return seeds.select("seed_id", "seed", (F.col("seed") - steps).alias("exit_value"),
                        steps.alias("steps"))


ITERATE_COUNTDOWN_EXITS_SQL = """
SELECT seed_id, seed, CASE WHEN seed >= 1 THEN 0 ELSE seed - 1 END AS exit_value,
       CASE WHEN seed >= 1 THEN seed ELSE 1 END AS steps
FROM countdown_seeds WHERE seed IS NOT NULL
"""
