"""Folders of text files as tables or streams of lines, and text sinks.

Lines end at ``\\n`` only, so a carriage return or tab inside a line is kept
byte for byte.  A folder laid out as ``file_name=<name>/`` sub-folders yields
the ``file_name`` of each line's source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE = T.StructType([T.StructField("value", T.StringType())])
NAMED_LINE = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField("file_name", T.StringType())])


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of text files as a bounded table with one ``value`` column."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .schema(LINE).text(folder))


def read_named_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A ``file_name=`` partitioned folder of text files: ``value`` and ``file_name``."""
    return spark.read.option("lineSep", "\n").schema(NAMED_LINE).text(folder)


def stream_lines(spark: SparkSession, folder: str, named: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in ``folder`` as a stream of lines, with a fixed schema."""
    reader = spark.readStream.option("lineSep", "\n").schema(NAMED_LINE if named else LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def write_lines(df: DataFrame, folder: str, column: str = "line", mode: str = "overwrite") -> str:
    """Write one column of text as lines (``\\n``-terminated) into ``folder``."""
    df.select(column).write.mode(mode).option("lineSep", "\n").text(folder)
    return folder
