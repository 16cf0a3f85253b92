"""Seeded order and numbering of the rows of large groups, without a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group's rows are ordered in this many parts of their own.
PARTS = 64


def number_rows(rows: DataFrame, group: list[str], seeded: Column, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts 0, 1, 2 ... in each group, in the order of ``seeded``.

    ``seeded`` is a 64-bit hash.  Its value range is cut into parts; a small table of counts per part
    gives each part the number that it starts at, and rows are only sorted within parts.
    Rows with equal hashes take neighbouring numbers.  The group columns must not be null.
    """
    width = 2**64 // PARTS
    part = F.floor(F.col("_order") / F.lit(float(width))).cast("int")
    ordered = rows.withColumn("_order", seeded).withColumn("_part", part)
    key = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
              .select(*key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("_order"))
    return (ordered.withColumn("_place", place).join(starts, key)
            .withColumn(name, (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_order", "_part", "_place", "_start"))
