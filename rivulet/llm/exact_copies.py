"""Exact copies by content sort.

Texts are dealt over the cluster by value ranges whose splitters Spark samples,
sorted there (on disk where memory does not hold them), so that equal texts are
neighbours, and each run of equal neighbours keeps one row.  A text that alone would
fill much of a range is found in a sample and cut into pieces by document
id before the sort; its pieces are merged afterwards in a table with one row per such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table
from rivulet.plans.io import materialize

# Sampled rows per range.  A text with half a range's share of them is cut into pieces,
# so at most two texts per range are.
SAMPLED_PER_RANGE = 50
# Characters of a text that place it in a range; texts that open alike are told apart by hash there.
OPENING = 32


def _frequent(rows: DataFrame, ranges: int) -> list[int]:
    """Hashes of the texts that hold half a range or more of the sampled rows."""
    total = rows.count()
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(total, 1))
    counted = rows.sample(share, seed=7).groupBy("text_hash").count()
    return [r.text_hash for r in counted.where(F.col("count") >= SAMPLED_PER_RANGE // 2).collect()]


def sorted_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` as (row, id, text, cut, keep_id, group_size, first).

    ``row`` holds all columns of the input.  ``keep_id`` is the largest id of the
    run of equal texts that the row stands in, ``group_size`` the length of the run, and
    ``first`` marks the one row that stays of it, also where rows repeat whole.
    Null counts as an empty text.  ``cut`` marks texts whose pieces are runs of their own.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
                       F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.col(text).isNull().alias("was_null"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent(docs.select(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash")), ranges)
    # Spark samples the splitters on the driver, so they are openings and hashes rather than whole texts.
    # A constant piece would keep it from seeing that the ranges already hold whole runs.
    range_key = ["opening", "text_hash", *["piece"][:len(frequent)]]
    dealt = (rows.withColumn("opening", F.substring("text", 1, OPENING)).withColumn("text_hash", F.xxhash64("text"))
             .withColumn("cut", F.col("text_hash").isin(frequent) if frequent else F.lit(False))
             .withColumn("piece", F.when(F.col("cut"), F.pmod(F.xxhash64("id"), F.lit(ranges))).otherwise(F.lit(0)))
             .repartitionByRange(*range_key))
    run = Window.partitionBy(*range_key, "text")
    return (dealt
            .withColumn("place", F.row_number().over(run.orderBy(F.col("id").desc_nulls_last())))
            .withColumn("keep_id", F.max("id").over(run))
            .withColumn("group_size", F.count(F.lit(1)).over(run))
            .select("row", "id", "text", "was_null", "cut", "keep_id", "group_size",
                    (F.col("place") == 1).alias("first")))


def merge_pieces(runs: DataFrame, digest: str) -> DataFrame:
    """Join the runs of texts that were cut into pieces: one keep_id and size for all of them.

    The merged table has one row per text that was cut, at most two per range of the sort,
    so every task gets a copy of it.
    """
    whole = (runs.where(F.col("cut") & F.col("first")).groupBy(digest)
             .agg(F.max("keep_id").alias("whole_id"), F.sum("group_size").alias("whole_size")))
    joined = runs.join(F.broadcast(whole), digest, "left")
    return (joined
            .withColumn("first", F.col("first") & (~F.col("cut") | F.col("keep_id").eqNullSafe(F.col("whole_id"))))
            .withColumn("keep_id", F.coalesce("whole_id", "keep_id"))
            .withColumn("group_size", F.coalesce("whole_size", "group_size"))
            .drop("whole_id", "whole_size"))


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, the one with the largest id.

    Columns are unchanged.  An empty and a null text are equal.
    """
    runs = sorted_runs(docs).where("first").withColumn("digest", _digest(F.col("text")))
    kept = merge_pieces(materialize(spark, runs, "exact_copies"), "digest").where("first")
    text = F.when(~F.col("was_null"), F.col("text")).alias("text")
    return kept.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays and the size of its group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    runs = sorted_runs(docs).select("id", _digest(F.col("text")).alias("text_sha256"), "cut",
                                    "keep_id", "group_size", "first")
    return merge_pieces(materialize(spark, runs, "exact_copies"), "text_sha256").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("first").alias("kept"), "text_sha256")
