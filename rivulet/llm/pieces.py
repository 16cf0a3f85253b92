"""SentencePiece encoding by a forward pass that words with the same beginning share.

The distinct marked words of a batch are sorted, which is the depth-first order of their trie, and each word goes on
from the states of the characters it has in common with the one before.  The model merges pairs
(BPE), so the state of a prefix is not a best sum of scores but its one valid last piece: a
piece can follow another if merging the two together keeps the boundary between them.  Prefixes that no
candidate piece begins after are passed over.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
MARK = "▁"
# No piece joins these letters with other characters, so words are cut there and fewer of them are distinct.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Words that a worker remembers; beyond that it starts anew.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 48
DOCUMENTS_AT_ONCE = 500
# Up to this length only the prefixes that a word needs are looked at, by recursion; beyond it all are, in order.
SHORT_WORD = 200
# Score of a pair that is no piece, and the sizes that a piece can have whatever its ending.
NO_PIECE = float("-inf")
SHORT = (2, 1)


class PieceEncoder:
    """Encodes and decodes as the library does for a BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        text = [b"" if library.is_control(i) else library.id_to_piece(i).encode() for i in ids]
        # ids are kept as the bytes of 32-bit integers, so those of a text are joined without making a list
        self.byte_ids = [b""] * 256
        self.scores: dict[str, float] = {}
        self.ids: dict[str, bytes] = {}
        for i in ids:
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = np.int32(i).tobytes()
                text[i] = bytes([int(piece[3:5], 16)])
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.scores[piece], self.ids[piece] = library.get_score(i), np.int32(i).tobytes()
        self.text = pa.array(text, pa.binary())
        # by their last three characters, the sizes that pieces have, longest first
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                endings.setdefault(piece[-3:], set(SHORT)).add(len(piece))
        self.sizes = {ending: tuple(sorted(sizes, reverse=True)) for ending, sizes in endings.items()}
        self.words = re.compile(rf"\n|{MARK}*(?:[{LETTERS}]+|[^{LETTERS}{MARK}\n]+)|{MARK}+")
        if not all(self.words.fullmatch(piece) for piece in self.ids):
            raise ValueError("pieces of this model cross words or lines")
        self.known: dict[str, bytes] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the pair of best score is merged until none is left."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) != NO_PIECE:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            for i in range(max(0, at - 1), min(at + 1, len(pairs))):
                pairs[i] = score(parts[i] + parts[i + 1], NO_PIECE)
        return parts

    def can_follow(self, before: str, piece: str) -> bool:
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        answer = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.follows[before, piece] = answer
        return answer

    def last_piece(self, word: str, end: int, last: list[str | None]) -> str:
        """The last piece of the first ``end`` characters; ``last`` holds those of the prefixes looked at so far."""
        for size in self.sizes.get(word[max(0, end - 3):end], SHORT):
            if size > end:
                continue
            piece = word[end - size:end]
            if size == 1 or piece in self.ids:
                before = last[end - size]
                if before is None:
                    before = self.last_piece(word, end - size, last)
                answer = self.follows.get((before, piece))
                if self.can_follow(before, piece) if answer is None else answer:
                    break
        last[end] = piece
        return piece

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of sorted words."""
        last: list[str | None] = [""]
        previous, ids = "", self.ids
        for word in words:
            length = len(word)
            del last[len(os.path.commonprefix((previous, word))) + 1:]
            start = len(last)
            last.extend([None] * (length + 1 - start))
            for end in range(start, length) if length > SHORT_WORD else ():
                self.last_piece(word, end, last)
            previous, end, found = word, length, []
            while end:
                piece = last[end] or self.last_piece(word, end, last)
                if piece in ids:
                    found.append(ids[piece])
                else:  # a character that no piece has is written as its bytes
                    found.extend(self.byte_ids[b] for b in reversed(piece.encode()))
                end -= len(piece)
            found.reverse()
            yield word, b"".join(found)

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = [self.words.findall((MARK + text).replace(" ", MARK)) if text else [] for text in texts]
        known = self.known
        new = set(chain.from_iterable(split)).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(chain.from_iterable(split))
        known.update(self.encode_words(sorted(new)))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        pieces = pa.ListArray.from_arrays(ids.offsets, self.text.take(ids.values))
        texts = [text.decode("utf-8", "replace").replace(MARK, " ") for text in pc.binary_join(pieces, b"").to_pylist()]
        return [text.removeprefix(" ") for text in texts]


@functools.lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, token_ids, round_trip) for every row of ``docs`` (doc_id, text).

    ``round_trip`` says whether decoding gives the text back, which it does unless the text has the mark
    for spaces itself.  ``model_file`` defaults to the 32k model in the folder TOKENIZER_DIR; it is read once
    here and sent to the tasks.  Null counts as an empty text, which has no tokens.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = pieces.encode(texts)
                same = [decoded == text for decoded, text in zip(pieces.decode(ids), texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pc.list_value_length(ids).cast(pa.int64()), ids,
                     pa.array(same, pa.bool_())],
                    ["doc_id", "n_tokens", "token_ids", "round_trip"])
        # a worker that waits for other tasks keeps no more than the model
        pieces.known.clear()
        pieces.follows.clear()

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_documents(read_table(spark, folder, "documents"))
