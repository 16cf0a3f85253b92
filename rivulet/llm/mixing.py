"""Mix sources to target weights by subset-sum budget fitting.

A source's target is met in whole documents.  Its documents are counted by exact length, the
counts are cut down in proportion, and a bounded-knapsack dynamic program picks from what is left
the lengths that fill the remaining budget.  The documents of each length are then taken in a seeded order, so
reruns agree and no list of documents leaves the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.numbering import number_rows
from rivulet.llm.tables import read_table, words_of
from rivulet.plans.io import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# The largest budget that the dynamic program fills; whole documents cover the rest before.
PROGRAM_BUDGET = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size) with ``target``: shares of the total by weight, at most ``repeats`` times a source.

    Sources take the weights in turn, in code point order, null last.  What a source cannot take
    is shared among the others by weight: with sources ordered by the level at which they are full,
    the first level that the rest can hold is the one that all of them share.  Later ones are not higher,
    so it is the highest that fits, also where sources are full at the same level.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                      (turn % len(weights) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * float(repeats))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = limits.withColumn("level", left / sharing)
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (levels.withColumn("common", common)
            .select("source", "source_size",
                    F.least(F.coalesce(F.col("common") * F.col("weight"), F.col("limit")), "limit").alias("target")))


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to nearly ``budget``."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # the program gets room to choose in, which for a small source is all of it
    exact = counts * (max(0, budget - PROGRAM_BUDGET // 2) / total)
    taken = np.minimum(np.floor(exact).astype(np.int64), counts)
    left = budget - int((lengths * taken).sum())
    # lengths whose share was rounded down most get one more, then the longest fill up
    for i in np.argsort(-(exact - taken), kind="stable"):
        if left <= PROGRAM_BUDGET // 2:
            break
        if taken[i] < counts[i] and lengths[i] <= left:
            taken[i] += 1
            left -= int(lengths[i])
    for i in np.argsort(-lengths, kind="stable"):
        if left <= PROGRAM_BUDGET:
            break
        more = min(int(counts[i] - taken[i]), left // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    for i, more in _knapsack(lengths, counts - taken, left).items():
        taken[i] += more
    return taken


def _knapsack(lengths: np.ndarray, free: np.ndarray, budget: int) -> dict[int, int]:
    """Bounded knapsack: index to number taken, for the sum nearest to ``budget``.

    Bit s of ``reached`` says whether some choice adds up to s.  Counts are split into powers
    of two, so each is one shift.  It ends as soon as the budget itself is reached.
    """
    if budget <= 0:
        return {}
    inside = (1 << (2 * budget + 1)) - 1
    reached, steps = 1, []
    for i in np.argsort(-lengths, kind="stable"):
        size, left, part = int(lengths[i]), min(int(free[i]), 2 * budget // int(lengths[i])), 1
        while left > 0 and not reached >> budget & 1:
            part = min(part, left)
            steps.append((int(i), part, reached))
            reached |= reached << part * size & inside
            left, part = left - part, part * 2
    below = (reached & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reached >> (budget + 1)
    over = (above & -above).bit_length() if above else None
    total = below if over is None or budget - below <= over else budget + over
    chosen: dict[int, int] = {}
    for i, part, earlier in reversed(steps):
        if not earlier >> total & 1:
            chosen[i] = chosen.get(i, 0) + part
            total -= part * int(lengths[i])
    return chosen


def _take_by_length(counts: pd.DataFrame) -> pd.DataFrame:
    """Of one source, by length: how often to take every document, and how many to take once more.

    Documents are taken again before others are taken at all only where that brings the source nearer to its target.
    """
    counts = counts.sort_values("size")
    lengths, n, rounds = counts["size"].to_numpy(), counts["n"].to_numpy(), int(counts["rounds"].iloc[0])
    budget = round(counts["target"].iloc[0]) - rounds * int(counts["source_size"].iloc[0])
    best, gap = np.zeros_like(n), abs(budget)
    for copies in range(1, MOST_REPEATS - rounds + 1):
        if gap == 0:
            break
        taken = fill_budget(lengths, n * copies, budget)
        if abs(budget - int((lengths * taken).sum())) < gap:
            best, gap = taken, abs(budget - int((lengths * taken).sum()))
    return counts[["source_key", "size"]].assign(every=rounds + best // n, more=best % n)


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of each.

    A document is taken whole, 0 to 3 times.  Texts without words have size 0 and are never
    taken.  Documents without a source are a source of their own.  Repeated rows count as documents.
    """
    sized = (docs.withColumn("size", F.size(words_of(F.col("text"))).cast("long"))
             .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("text"))
    # written once, so words are counted once for the lengths, the targets and the choice
    sized = materialize(docs.sparkSession, sized, "source_mix", "sizes")
    lengths = sized.groupBy("source", "source_key", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source").withColumn(
        "rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    repeats = (lengths.where("size > 0").select("source_key", "size", "n").join(targets, "source_key")
             .groupBy("source_key").applyInPandas(_take_by_length, "source_key string, size long, every long, more long"))
    numbered = number_rows(sized, ["source_key", "size"], F.xxhash64("doc_id", F.lit("mix")), "place")
    times = F.coalesce(F.col("every") + (F.col("place") < F.col("more")).cast("long"), F.lit(0))
    return (numbered.join(targets, "source_key").join(repeats, ["source_key", "size"], "left")
            .withColumn("taken", (F.col("size") * times).cast("long"))
            .drop("source_key", "rounds", "every", "more", "place"))


def apply_mix(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, with the columns unchanged.

    Rows are found again by a hash of all columns.  Equal rows share what the mix takes of them together.
    """
    key = F.xxhash64(*docs.columns, F.lit("row"))
    taken = F.when(F.col("size") > 0, F.expr("taken div size")).otherwise(F.lit(0))
    shares = (mix_sources(docs.select("doc_id", "source", "text", key.alias("row_key"))).groupBy("row_key")
              .agg(F.sum(taken).alias("times"), F.count(F.lit(1)).alias("rows")).where("times > 0"))
    shares = materialize(spark, shares.selectExpr("row_key", "times div rows AS each", "times % rows AS more"), "source_mix", "shares")
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))

    def repeated(found: DataFrame, times: str) -> DataFrame:
        return found.select("row", F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select("row.*")

    evenly = repeated(rows.join(shares.where("each > 0"), "row_key"), "each")
    # only equal rows that can't share evenly have more
    uneven = rows.join(shares.where("more > 0"), "row_key").groupBy("row_key", "more").agg(F.any_value("row").alias("row"))
    return evenly.unionByName(repeated(uneven, "more"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
