"""Feedback loops: apply a step, feed back rows that pass a test, let the rest leave.

Spark plans have no cycles, so a loop is a sequence of plans over a shrinking
working set.  Every round reads only the rows still in the loop; lineage is cut
every few rounds with a reliable checkpoint in the session's shared checkpoint
folder, so a lost executor recomputes at most those few rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], feedback: Column,
            max_rounds: int | None = None, checkpoint_every: int = 10) -> DataFrame:
    """Run ``step`` at least once on every row; rows meeting ``feedback`` go round again.

    Returns every step's output with ``round`` (1 for the first step).  A row
    whose output fails ``feedback`` (or makes it null) has left the loop.
    With ``max_rounds``, raises when rows are still looping after that many rounds.
    """
    checkpoint_root(df.sparkSession)
    working = df
    outputs: list[DataFrame] = []
    for rnd in count(1) if max_rounds is None else range(1, max_rounds + 1):
        produced = step(working).withColumn("round", F.lit(rnd))
        if rnd % checkpoint_every == 0:
            produced = produced.checkpoint(eager=True)
        outputs.append(produced)
        working = produced.where(F.coalesce(feedback, F.lit(False))).drop("round")
        if working.isEmpty():
            break
    else:
        raise RuntimeError(f"rows still in the loop after {max_rounds} rounds")
    result = outputs[0]
    for more in outputs[1:]:
        result = result.unionByName(more)
    return result
