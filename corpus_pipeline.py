"""A training corpus from raw documents: judge, drop copies, drop near copies, mix, encode.

Every stage is a function of (spark, docs, folder) and works on all that the one before kept.  Its result is written
before the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import exact_copies, mixing, near_duplicates, pieces, quality
from rivulet.llm.tables import read_table
from rivulet.plans.io import materialize


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents as piece ids, a row for each time the mix takes a document."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", quality.keep_good),
    ("exact copies", exact_copies.keep_one_copy),
    ("near duplicates", near_duplicates.keep_one_of_each_class),
    ("source mixing", mixing.apply_mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the encoded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), "corpus", name.replace(" ", "_"))
    return docs
