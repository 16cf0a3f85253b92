"""Byte-pair encoding by merge rank, and decoding from vocabulary strings.

The symbols of a word form a doubly linked list, and every pair of neighbours that has a merge waits in a priority
queue by rank.  The best pair is merged in place; entries whose symbols have changed since are skipped when they come
up.  A word of n symbols so costs n log n, however long it is.  White space parts words whatever stands around
it, so each distinct run of other characters is encoded once per worker.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table

MODEL = "word_bpe_49k.json"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = string.ascii_letters
# Words that a worker remembers before it starts anew, and as many pieces of words, the latest used; none is longer.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 48
DOCUMENTS_AT_ONCE = 500
# What a model may set, as its words are merged here by rank alone.
PLAIN_MODEL = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
               "byte_fallback": False, "ignore_merges": False}


class WordEncoder(dict):
    """Ids of words, as the bytes of 32-bit integers; a word is encoded when it is first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        model = parts["model"]
        if any(model.get(name) not in (value, None) for name, value in PLAIN_MODEL.items()) or parts["decoder"]:
            raise ValueError("expected a BPE model without dropout, unknown token, byte fallback and decoder")
        if any(token[flag] for token in parts["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must stand for their exact text")
        library = tokenizers.Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.word_end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.at_added = re.compile("|".join(f"({re.escape(text)})" for text in self.added) or r"(?!)")
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        # a pair (a, b) is kept as the number a * width + b
        self.width = 1 + max(self.ids.values())
        self.ranks = {self.ids[a] * self.width + self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [self.ids[a + b] for a, b in pairs]
        self.short_piece = functools.lru_cache(REMEMBERED)(self.new_piece)
        self.letters_stay = self.split_word(LETTERS) == [LETTERS.lower()]
        strings = [""] * (1 + max([*self.ids.values(), *self.added.values()]))
        for text, number in (self.ids | self.added).items():
            strings[number] = text
        self.strings = pa.array(strings, pa.string())

    def merged(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges, the lowest rank first and the leftmost of equals."""
        size, width, rank_of = len(symbols), self.width, self.ranks.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []
        for at in range(size - 1):
            rank = rank_of(symbols[at] * width + symbols[at + 1])
            if rank is not None:
                queue.append(rank * size + at)
        heapq.heapify(queue)
        while queue:
            rank, left = divmod(heapq.heappop(queue), size)
            right = after[left]
            if symbols[left] < 0 or right == size or rank_of(symbols[left] * width + symbols[right]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[left] = joined = self.joined[rank]
            symbols[right] = -1
            right = after[left] = after[right]
            if right < size:
                before[right] = left
                rank = rank_of(joined * width + symbols[right])
                if rank is not None:
                    heapq.heappush(queue, rank * size + left)
            left = before[left]
            if left >= 0:
                rank = rank_of(symbols[left] * width + joined)
                if rank is not None:
                    heapq.heappush(queue, rank * size + left)
        return [symbol for symbol in symbols if symbol >= 0]

    def split_word(self, word: str) -> list[str]:
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]

    def encode_word(self, word: str) -> bytes:
        if self.letters_stay and word.isascii() and word.isalpha():
            return self.encode_piece(word.lower())
        found = []
        for part in self.at_added.split(word):
            if part in self.added:
                found.append(array("i", [self.added[part]]).tobytes())
            elif part:
                found += map(self.encode_piece, self.split_word(part))
        return b"".join(found)

    def encode_piece(self, piece: str) -> bytes:
        if len(piece) <= LONGEST_REMEMBERED:
            return self.short_piece(piece)
        return self.new_piece(piece)

    def new_piece(self, piece: str) -> bytes:
        symbols = [*map(self.ids.__getitem__, piece[:-1]), self.ids[piece[-1] + self.word_end]]
        return array("i", self.merged(symbols)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> pa.ListArray:
        if len(self) > REMEMBERED:
            self.clear()
        ids = [b"".join(map(self.__getitem__, WORD.findall(text))) for text in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The vocabulary strings of each list with spaces between, as for any model that names no decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.strings.take(ids.values)), " ")


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, token_ids, decoded) for every row of ``docs`` (doc_id, text), special tokens only where a text has them.

    ``model_file`` defaults to the 49k vocabulary in the folder TOKENIZER_DIR; it is read once here and sent to the
    tasks.  Null, empty and blank texts have no tokens and decode to an empty text.  Repeated rows stay rows of their
    own, and other columns are not looked at.  Very long texts and words are encoded whole.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                ids = words.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), ids, words.decode(ids)],
                                                 ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, decoded string")


def document_word_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    encoded = encode_documents(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
