"""Kafka topics: reader options, topic selection and message decoding.

``kafka_stream`` builds Spark's Kafka source from a topic list, a topic pattern
or an explicit (topic, partition) assignment, starting at the earliest offsets.
The same selections apply to any frame in the Kafka record layout (key, value,
topic, partition, offset, timestamp, timestampType), such as an archive of
consumed records, through :func:`select_topics`.

Message values are bytes.  :func:`decode_utf8` turns them into text, replacing
each invalid byte sequence by U+FFFD; :func:`with_json_message` parses them into a
VARIANT and rejects text that is not one whole JSON value.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition", "offset"]


def kafka_options(bootstrap_servers: str, topics: Sequence[str] | None = None,
                  pattern: str | None = None,
                  assign: Mapping[str, Sequence[int]] | None = None,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for exactly one way of choosing topics."""
    chosen = [x is not None for x in (topics, pattern, assign)]
    if sum(chosen) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": starting_offsets}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    elif pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        opts["assign"] = json.dumps({t: list(p) for t, p in assign.items()})
    return opts


def kafka_stream(spark: SparkSession, bootstrap_servers: str, **selection) -> DataFrame:
    """A streaming frame of Kafka records (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, **selection)).load()


def select_topics(records: DataFrame, topics: Sequence[str] | None = None,
                  pattern: str | None = None,
                  assign: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """The records of listed topics, of topics whose whole name matches ``pattern``,
    or of the assigned (topic, partition) pairs."""
    if sum(x is not None for x in (topics, pattern, assign)) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    if topics is not None:
        return records.where(F.col("topic").isin(list(topics)))
    if pattern is not None:
        return records.where(F.col("topic").rlike(rf"\A(?:{pattern})\z"))
    cond = F.lit(False)
    for topic, parts in assign.items():
        cond = cond | ((F.col("topic") == topic) & F.col("partition").isin(list(parts)))
    return records.where(cond)


def once_per_message(records: DataFrame) -> DataFrame:
    """Redelivered copies removed: each (topic, partition, offset) once."""
    return records.dropDuplicates(MESSAGE_ID)


def decode_utf8(value: Column | str) -> Column:
    """Message bytes as text; each invalid UTF-8 sequence becomes U+FFFD; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the message bytes are valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(v.cast("string"))


def with_json_message(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the message parsed as a VARIANT, or null unless it is one whole JSON value.

    The bytes must be valid UTF-8.  White space may surround the value; anything
    else after it makes the message invalid.  The parser itself ignores what follows a
    value, so the text is parsed as the first of two array elements, the second being
    its length: only one whole value leaves exactly these two.

    The parsed array comes out of a one-element ``explode``.  Filters on fields of the message then stay above it; were they
    pushed below, each reference to the value would be replaced by the whole
    parsing expression and every message parsed once per reference.
    """
    text = F.col(value).cast("string")
    pair = F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]"))
    parsed = df.withColumn("_pair", F.explode(F.array(F.try_parse_json(F.when(F.is_valid_utf8(text), pair)))))
    whole = ((F.try_variant_get("_pair", "$[1]", "long") == F.length(text))
             & F.variant_get("_pair", "$[2]", "variant").isNull())
    return parsed.withColumn(
        name, F.explode(F.array(F.when(whole, F.variant_get("_pair", "$[0]", "variant"))))).drop("_pair")


def json_type(variant: Column, path: str) -> Column:
    """The type name of the value at ``path`` (e.g. ``STRING``, ``BIGINT``), null if absent."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def is_json_object(variant: Column) -> Column:
    return F.schema_of_variant(variant).startswith("OBJECT")
