"""Row transforms over one or more inputs: map, filter, flat-map, split, connect, union.

They are thin on purpose: each is a projection, filter, generator or union that
Catalyst can push down, prune and fuse into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import comma_tokens


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Bag union by column name: every row of every input, duplicates kept."""
    out = first
    for other in others:
        out = out.unionByName(other)
    return out


def union_self(df: DataFrame) -> DataFrame:
    """An input united with itself: every row comes out twice."""
    return df.unionByName(df)


def split_by_predicate(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Two complementary branches: rows where ``predicate`` holds, and all the others.

    A null predicate counts as false, so no row is lost between the branches.
    """
    holds = F.coalesce(predicate, F.lit(False))
    return df.where(holds), df.where(~holds)


def connect(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """Carry two inputs in one, each row keeping its own record type.

    The result has ``side`` (1 or 2) and one struct column per input, null on
    rows of the other input.  Nothing is matched between the two.
    """
    first_type = first.schema
    second_type = second.schema
    a = first.select(F.lit(1).alias("side"),
                     F.struct(*[F.col(c) for c in first.columns]).alias(first_name),
                     F.lit(None).cast(second_type).alias(second_name))
    b = second.select(F.lit(2).alias("side"),
                      F.lit(None).cast(first_type).alias(first_name),
                      F.struct(*[F.col(c) for c in second.columns]).alias(second_name))
    return a.unionByName(b)


def flat_map_tokens(df: DataFrame, value_col: str, keep: Sequence[str] = (),
                    pos_name: str = "pos", token_name: str = "word") -> DataFrame:
    """One row per comma token of ``value_col``, with its 0-based position and ``keep`` columns."""
    return df.select(*keep, F.posexplode(comma_tokens(value_col)).alias(pos_name, token_name))


def co_flat_map(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union of two inputs that were each flat-mapped by their own function.

    Both inputs must already have the common output columns; this only checks
    that they agree and unites them.
    """
    if first.columns != second.columns:
        raise ValueError("both sides of a co-flat-map must produce the same columns")
    return first.unionByName(second)


# Longest array that is built to repeat a row.
REPEAT_BLOCK = 65_536


def count_up(df: DataFrame, upto: Column, name: str) -> DataFrame:
    """Each row once for every number from 1 to ``upto`` (at least 1), added as ``name``.

    The numbers come in blocks, so a row that is repeated billions of times needs no
    array of that length.
    """
    first, last = F.col("_first"), F.col("_first") + F.lit(REPEAT_BLOCK - 1)
    blocks = df.withColumn("_upto", upto.cast("bigint")).withColumn("_first", F.explode(
        F.sequence(F.lit(1).cast("bigint"), F.col("_upto"), F.lit(REPEAT_BLOCK).cast("bigint"))))
    return blocks.withColumn(name, F.explode(F.sequence(first, F.least(last, F.col("_upto"))))).drop(
        "_first", "_upto")
