"""Number-line jobs: strict 64-bit parsing, doubling with wrap-around, sign routing.

A line parses when it is one optional ASCII sign and one or more Unicode
decimal digits, nothing else, within the signed 64-bit range.  Lines that do
not parse are kept aside with their raw text instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.numbers import (
    ASCII_EQUIVALENTS,
    NON_ASCII_DIGITS,
    double_wrapping,
    parse_long_strict,
)
from rivulet.functions.text import labelled
from rivulet.operators.transforms import split_by_predicate
from rivulet.plans.io import write_table
from rivulet.session import run_folder
from rivulet.sources.tables import read_table


def _numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "number_lines")


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Every line with ``parsed`` (null when invalid) and ``valid``."""
    parsed = parse_long_strict("value")
    return lines.select("line_id", "value", parsed.alias("parsed"),
                        parsed.isNotNull().alias("valid"))


def parse_long_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each number line parsed strictly, with a flag for lines that do not parse."""
    return parse_numbers(_numbers(spark, base_dir))


def map_double_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twice each valid number, wrapping on 64-bit overflow; invalid lines go to a reject table."""
    parsed = parse_numbers(_numbers(spark, base_dir))
    good, bad = split_by_predicate(parsed, F.col("valid"))
    folder = run_folder(spark, "map_double_numbers")
    write_table(bad.select("line_id", "value"), os.path.join(folder, "rejected"))
    return good.select("line_id", double_wrapping("parsed").alias("doubled"))


def split_numbers_by_sign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid numbers routed to ``positive`` or ``non_positive``, each branch written on its own.

    The input is parsed once and cached for the two branch writes, then the
    branches are read back and united.
    """
    parsed = parse_numbers(_numbers(spark, base_dir)).where(F.col("valid"))
    positive, rest = split_by_predicate(parsed, F.col("parsed") > 0)
    folder = run_folder(spark, "split_numbers_by_sign")
    cols = [F.col("line_id"), F.col("parsed").alias("number")]
    write_table(positive.select(*cols, F.lit("positive").alias("branch")),
                os.path.join(folder, "positive"))
    write_table(rest.select(*cols, F.lit("non_positive").alias("branch")),
                os.path.join(folder, "non_positive"))
    return (spark.read.parquet(os.path.join(folder, "positive"))
            .unionByName(spark.read.parquet(os.path.join(folder, "non_positive"))))


def sink_labelled_lines(spark: SparkSession, base_dir: str, label: str = "minusOne") -> DataFrame:
    """Each number line as text under a label, as a labelled print shows it."""
    return _numbers(spark, base_dir).select("line_id", labelled("value", label).alias("text"))


SINK_LABELLED_LINES_SQL = "SELECT line_id, 'minusOne> ' || value AS text FROM number_lines"


# The same parsing rule in DuckDB: map Unicode digits to ASCII, check the shape, cast.
_PARSED_SQL = (
    "SELECT line_id, value, CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') "
    "THEN try_cast(d AS BIGINT) END AS parsed "
    f"FROM (SELECT line_id, value, translate(value, '{NON_ASCII_DIGITS}', '{ASCII_EQUIVALENTS}') AS d "
    "FROM number_lines)")

PARSE_LONG_VALUES_SQL = f"SELECT line_id, value, parsed, parsed IS NOT NULL AS valid FROM ({_PARSED_SQL})"

MAP_DOUBLE_NUMBERS_SQL = (
    "SELECT line_id, CAST(((parsed::HUGEINT * 2 + '9223372036854775808'::HUGEINT) "
    "% '18446744073709551616'::HUGEINT + '18446744073709551616'::HUGEINT) "
    "% '18446744073709551616'::HUGEINT - '9223372036854775808'::HUGEINT AS BIGINT) AS doubled "
    f"FROM ({_PARSED_SQL}) WHERE parsed IS NOT NULL")

SPLIT_NUMBERS_BY_SIGN_SQL = (
    "SELECT line_id, parsed AS number, "
    "CASE WHEN parsed > 0 THEN 'positive' ELSE 'non_positive' END AS branch "
    f"FROM ({_PARSED_SQL}) WHERE parsed IS NOT NULL")
