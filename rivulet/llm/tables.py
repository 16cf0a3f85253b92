"""Reading the text tables, and what all operators mean by a word."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, a parquet file or a folder of part files."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column that a lambda function refers to is evaluated again for every
    element; bound as the only element of an array, it is evaluated once.
    """
    return F.transform(F.array(value), body)[0]
