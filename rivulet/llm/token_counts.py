"""Token counts of the parts of a document by offset mapping.

A document is encoded once as a whole, as training will see it.  The character span of each token is then
matched with the spans of the parts, so the counts of the parts add up to the count of the whole.  A token that
crosses a boundary belongs to the part with its first character, or its last if so asked.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# White space as the pattern has it.  The library can't match runs of many 100,000 characters, so long ones are cut out.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, one that takes a text as a single piece, and the number of bytes of each token."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    by_pattern, whole = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
                         for pattern in (PATTERN, r"(?s:.+)"))
    return by_pattern, whole, sizes


def encode(text: str, ranks: bytes) -> list[int]:
    """Token ids of a text.  A long run of white space is one piece, without its last character if a word follows."""
    by_pattern, whole, _ = _encoding(ranks)
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += by_pattern.encode_ordinary(text[at:run.start()]) + whole.encode_ordinary(text[run.start():end])
        at = end
    return ids + by_pattern.encode_ordinary(text[at:])


def token_spans(text: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token; a token inside a character has it as both."""
    ends = np.cumsum(_encoding(ranks)[2][encode(text, ranks)])
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # which character each byte belongs to
    return character[np.append(0, ends[:-1])[:len(ends)]], character[ends - 1]


def line_ends(text: str) -> np.ndarray:
    """End of each line in characters, with its line feed."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return ends


def count_by_part(text: str, part_ends: np.ndarray, ranks: bytes, owner: str = "first") -> np.ndarray:
    """Tokens of each part of ``text``, where parts follow each other and end at ``part_ends``."""
    first, last = token_spans(text, ranks)
    part = np.searchsorted(part_ends, first if owner == "first" else last, side="right")
    return np.bincount(part, minlength=len(part_ends))


def count_line_tokens(docs: DataFrame, ranks_file: str | None = None, owner: str = "first") -> DataFrame:
    """(doc_id, n_tokens, line_tokens) for every row of ``docs`` (doc_id, text).

    ``ranks_file`` defaults to the 50k byte-level vocabulary in the folder TOKENIZER_DIR.  It is read once here and
    sent to the tasks.  Null counts as an empty text, which has one line of no tokens.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                lines.append(count_by_part(text, line_ends(text), ranks, owner) if text else np.zeros(1, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([int(n.sum()) for n in lines], pa.int64()),
                 pa.array(lines, pa.list_(pa.int64()))], ["doc_id", "n_tokens", "line_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, line_tokens array<long>")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_line_tokens(read_table(spark, folder, "documents"))
