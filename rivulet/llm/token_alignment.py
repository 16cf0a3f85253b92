"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other, and how often.

Both cut the same bytes.  Where tokens of both end at the same byte, the text falls into groups, and the two tokens that end
there are linked.  Most groups are one token on each side with the same bytes; an array from the ids of the first
tokenizer to the ids of the second knows those in advance.  They are counted in vectors as long as the vocabulary.
Only links of other groups go through a shuffle by pair of ids, and of these the pairs that hold a large part of all links
are sent to the documents instead, so no task gets all links of a frequent pair.

Neither tokenizer joins the end of a word with the space or line feed after it, so texts are cut there and every distinct
piece is encoded and aligned once per worker.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.tables import read_table
from rivulet.plans.io import materialize

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
MARK = "▁"
# White space as the byte-level pattern has it.  Texts are cut before a space or line feed that follows other characters, and
# after a word of these letters where ASCII text of another kind follows.
OTHER_SPACE = "\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = f" \n{OTHER_SPACE}"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PIECE = re.compile(f" ?[{LETTERS}]++(?=[\x00-@[-`{{-\x7f]|\\Z)|[{SPACE}]*+[^{SPACE}]++"
                   f"(?:[{OTHER_SPACE}][{SPACE}]*+(?:[^{SPACE}]++|\\Z))*+|[{SPACE}]++")
# What a piece of the second model may be for this to change nothing.
WITHIN_CUTS = re.compile(f"\n|{MARK}*(?:[{LETTERS}]+|[^{LETTERS}{MARK}\n]+)|{MARK}+")
# Pieces that a worker remembers before it starts anew, and the longest of them.
REMEMBERED = 250_000
LONGEST_REMEMBERED = 48
DOCUMENTS_AT_ONCE = 100
# Pieces encoded together; the library's answers take far more memory than the ids in them.
PIECES_AT_ONCE = 2000
# A pair with at least this part of all links outside the fast path is frequent, so there are no more such pairs than that.
FREQUENT_PART = 1 << 18
# An id pair (a, b) as one number is a * PAIR + b.
PAIR = 1 << 32


class Aligned(NamedTuple):
    """A piece of text: its groups as text, links of equal tokens by first id, other links, and numbers of tokens."""

    groups: str
    same: bytes
    other: bytes
    n_a: int
    n_b: int


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes in order for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    def __init__(self, byte_model: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for every core
        self.a = tokenizers.Tokenizer.from_str(byte_model)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        values = byte_values()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, number in json.loads(byte_model)["model"]["vocab"].items():
            self.bytes_a[number] = bytes(map(values.__getitem__, token))
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        # a byte piece only stands for characters that have no piece of their own
        usable = [i for i in range(len(self.bytes_b))
                  if not (self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_unused(i))]
        if not all(self.b.is_byte(i) or WITHIN_CUTS.fullmatch(self.b.id_to_piece(i)) for i in usable):
            raise ValueError("pieces of this model cross words or lines")
        by_bytes = {self.bytes_b[i]: i for i in sorted(usable, key=self.b.is_byte, reverse=True)}
        self.same = [by_bytes.get(text, -1) if text else -1 for text in self.bytes_a]
        self.name = [f",{i}" for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.known: dict[str, Aligned | None] = {}

    def align(self, text: bytes, a: list[int], b: list[int]) -> Aligned | None:
        """Groups and links of one piece of text; None if the tokens of either side don't give its bytes."""
        bytes_a, bytes_b, name = self.bytes_a, self.bytes_b, self.name
        if b"".join([bytes_a[i] for i in a]) != text or b"".join([bytes_b[i] for i in b]) != text:
            return None
        groups, same, other = [], array("i"), array("q")
        rest, ahead = iter(b), 0  # how many bytes the tokens of b are ahead
        names_a = names_b = ""
        for last_a in a:
            ahead -= len(bytes_a[last_a])
            names_a += name[last_a]
            while ahead < 0:
                last_b = next(rest)
                ahead += len(bytes_b[last_b])
                names_b += name[last_b]
            if not ahead:
                groups.append(f"{names_a[1:]}|{names_b[1:]}")
                names_a = names_b = ""
                if self.same[last_a] == last_b:
                    same.append(last_a)
                else:
                    other.append(last_a * PAIR + last_b)
        return Aligned(";".join(groups), same.tobytes(), other.tobytes(), len(a), len(b))

    def learn(self, pieces: list[str]) -> None:
        """Align pieces that are not known yet.

        The second tokenizer puts a space before every text.  It takes the place of the piece's own; other pieces are
        encoded after a line feed, and both are tokens of their own.
        """
        all_a = self.a.encode_batch(pieces, add_special_tokens=False)
        all_b = self.b.encode([piece[1:] if piece[0] == " " else f"\n{piece}" for piece in pieces], num_threads=1)
        for piece, a, b in zip(pieces, all_a, all_b, strict=True):
            if piece == " ":
                b = [self.b.piece_to_id(MARK)]
            self.known[piece] = self.align(piece.encode(), a.ids, b if piece[0] == " " else b[2:])

    def documents(self, texts: list[str]) -> list[list[Aligned] | None]:
        """The aligned pieces of each text with a space before it; None where the tokens don't give the text back."""
        split = [PIECE.findall(f" {text}") if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {piece for pieces in split for piece in pieces if piece not in self.known}
        unknown = iter(new)
        while pieces := list(islice(unknown, PIECES_AT_ONCE)):
            self.learn(pieces)
        found = [list(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return [None if None in pieces else pieces for pieces in found]


@functools.lru_cache(maxsize=1)
def aligner(byte_model: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_model, piece_model)


def read_models(byte_model: str | None, piece_model: str | None) -> tuple[str, bytes]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    with (open(byte_model or os.path.join(folder, BYTE_MODEL), encoding="utf-8") as definition,
          open(piece_model or os.path.join(folder, PIECE_MODEL), "rb") as model):
        return definition.read(), model.read()


def joined(pieces: list[Aligned] | None) -> Aligned:
    """A whole text from its pieces; without tokens if there are none."""
    if not pieces:
        return Aligned("", b"", b"", 0, 0)
    groups, same, other, n_a, n_b = zip(*pieces, strict=True)
    return Aligned(";".join(groups), b"".join(same), b"".join(other), sum(n_a), sum(n_b))


def _lists(parts: Sequence[bytes], kind: type) -> pa.ListArray:
    """Lists of numbers from the bytes of each."""
    ends = np.cumsum([0, *map(len, parts)]) // np.dtype(kind).itemsize
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), kind)))


def align_documents(docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, groups, same, other) for every row of ``docs`` (doc_id, text).

    ``groups`` is the text ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers in order.  ``same`` lists the ids of the
    first for links of two tokens with the same bytes, ``other`` the remaining links as ``a * PAIR + b``.  The model
    files default to those of the folder TOKENIZER_DIR; they are read once here and sent to the tasks.

    Null and empty texts, and texts that the tokens of either side don't give back, have no tokens and an empty
    ``groups``.  Repeated rows stay rows of their own, other columns are not looked at, and long texts are encoded whole.
    """
    definition, model = read_models(byte_model, piece_model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(definition, model)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                whole = [joined(pieces) for pieces in both.documents(part.column("text").to_pylist())]
                groups, same, other, n_a, n_b = zip(*whole, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array(groups, pa.string()), _lists(same, np.int32), _lists(other, np.int64)],
                    ["doc_id", "n_a", "n_b", "groups", "same", "other"])

    return docs.select("doc_id", "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, groups string, same array<int>, other array<long>")


def _count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of equal tokens by id, counted in one vector per task."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(total))
        counts[:len(total)] += total
        total = counts
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["a", "n"])


def link_counts(aligned: DataFrame, same_ids: np.ndarray) -> DataFrame:
    """(pair, n, equal, best) for every linked pair of ids: how often it is linked, and whether that is the most of its b.

    ``same_ids`` has the id of the same bytes for each id of the first tokenizer; ``equal`` marks pairs of that kind.
    """
    spark = aligned.sparkSession
    same = aligned.select("same").mapInArrow(_count_same, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    pair_of = spark.createDataFrame(
        pa.table({"a": np.arange(len(same_ids)), "pair": np.arange(len(same_ids)) * PAIR + same_ids}))
    equal = same.join(F.broadcast(pair_of), "a").select("pair", "n", F.lit(True).alias("equal"))
    other = aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count("pair").alias("n"))
    counts = equal.unionByName(other.withColumn("equal", F.lit(False))).withColumn("b", F.col("pair") % PAIR)
    counts = materialize(spark, counts, "token_alignment", "counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # a row for each id of the second tokenizer
    return counts.join(F.broadcast(most), "b").select("pair", "n", "equal", (F.col("n") == F.col("most")).alias("best"))


def _sums(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum of the values that belong to each list."""
    ends = np.append(0, np.cumsum(values))
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return ends[offsets[1:]] - ends[offsets[:-1]]


def score_links(aligned: DataFrame, same_ids: np.ndarray) -> DataFrame:
    """The rows of ``aligned`` with the corpus-wide counts of their links, in place of the links.

    Adds ``n_links``, ``n_best`` (links whose pair is the most frequent of its second id) and ``count_sum``.  ``aligned``
    must be a written table with a column ``row`` that tells its rows apart, as it is read several times.
    """
    spark = aligned.sparkSession
    counts = materialize(spark, link_counts(aligned, same_ids), "token_alignment", "best")
    links = counts.where(~F.col("equal")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # at most one pair for each id of the first tokenizer, and FREQUENT_PART others
    frequent = counts.where(F.col("equal") | (F.col("n") * FREQUENT_PART >= links))
    table = frequent.orderBy("pair").toArrow()
    pairs, n, best = (np.append(table.column(name).to_numpy().astype(np.int64), 0) for name in ("pair", "n", "best"))
    pairs = pairs[:-1]
    place_of_same = np.searchsorted(pairs, np.arange(len(same_ids)) * PAIR + same_ids)
    kept = [field for field in aligned.schema if field.name not in ("same", "other")]
    schema = T.StructType([*kept, *(T.StructField(name, T.LongType())
                                    for name in ("n_links", "frequent_sum", "frequent_best"))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, other = batch.column("same"), batch.column("other")
            links = other.flatten().to_numpy()
            place = np.searchsorted(pairs, links)
            place[np.append(pairs, -1)[place] != links] = len(pairs)  # not among the frequent: adds 0 here
            equal = place_of_same[same.flatten().to_numpy()]
            sums = [_sums(value[equal], same) + _sums(value[place], other) for value in (n, best)]
            sizes = pc.add(pc.list_value_length(same), pc.list_value_length(other)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), sizes, *map(pa.array, sums)],
                schema.names)

    rare = aligned.select("row", F.explode("other").alias("pair")).join(
        F.broadcast(frequent.select("pair")), "pair", "left_anti").join(counts, "pair").groupBy("row").agg(
        F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best"))
    return aligned.mapInArrow(score, schema).join(rare, "row", "left").select(
        *[field.name for field in kept if field.name != "row"], "n_links",
        (F.col("frequent_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))


def align_and_score(docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, groups_sha256, n_links, n_best, count_sum) for every row of ``docs`` (doc_id, text).

    Rows are treated as in :func:`align_documents`.  ``groups_sha256`` is the digest of the groups, empty without tokens.
    """
    definition, model = read_models(byte_model, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_documents(docs, byte_model, piece_model).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "same", "other")
    return score_links(materialize(docs.sparkSession, aligned, "token_alignment", "documents"),
                       np.array(aligner(definition, model).same))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the whole corpus."""
    scored = align_and_score(read_table(spark, folder, "documents"))
    # every group ends with exactly one link
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                         "groups_sha256")
