"""Toxicity by subword-bag embeddings: a document is the average of its subwords' vectors, scored by a linear softmax.

Subwords are the character sequences within words, hashed into a fixed number of buckets, so a misspelt or unseen
word still shares most of its vectors with the words of the training rows.  Vectors and softmax are
trained together in numpy on a bounded sample of labelled documents; all documents are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.shingles import constants, mix
from rivulet.llm.tables import read_table

# Labelled documents to learn from, at most; beyond that a seeded sample of them.
TRAINING_ROWS = 5000
LENGTHS = (4, 5, 6)
BUCKETS = 1 << 20
DIMENSIONS = 8
# A subword's weight is RARITY / (RARITY + its share of all subwords), so common ones hardly dilute the average.
RARITY = 1e-3
# A subword has a vector if it is in this many training documents, and if the number of toxic ones among them is this
# many standard deviations from chance.  The others would only be memorised.
LEAST_DOCUMENTS, LEAST_SIGNAL = 3, 5.0
STEPS, RATE, DECAY = 120, 0.1, 0.01
# Bytes scored at once; longer texts are read in blocks that overlap.
BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER[9:14] = 32
_PLACE = constants(max(LENGTHS), 7)


def subwords(data: np.ndarray) -> np.ndarray:
    """Buckets of the subwords of UTF-8 bytes.  White space is only their first or last byte and marks a word's edge."""
    letters = _LOWER[data]
    space = np.append(0, np.cumsum(letters == 32))
    found = []
    for length in LENGTHS:
        count = len(letters) - length + 1
        if count > 0:
            total = np.full(count, length, np.uint64)
            for i in range(length):
                total += letters[i:i + count] * _PLACE[i]
            inner = space[length - 1:length - 1 + count] - space[1:1 + count]
            found.append((mix(total[inner == 0]) & np.uint64(BUCKETS - 1)).astype(np.int32))
    return np.concatenate(found) if found else np.empty(0, np.int32)


def text_subwords(text: str | None) -> Iterator[np.ndarray]:
    """Subwords of a whole text, block by block."""
    data = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
    for at in range(0, len(data), BLOCK):
        yield subwords(data[at:at + BLOCK + max(LENGTHS) - 1])


class Model:
    """What scoring needs: each subword's weight, and its weight times what its vector adds to the toxic side."""

    def __init__(self, weights: np.ndarray, parts: np.ndarray, bias: float):
        self.weights, self.parts, self.bias = weights, parts, bias

    def score(self, text: str | None) -> float:
        weight = part = 0.0
        for found in text_subwords(text):
            weight += float(self.weights[found].sum())
            part += float(self.parts[found].sum())
        side = self.bias + (part / weight if weight else 0.0)
        return float(1 / (1 + np.exp(-np.clip(side, -50, 50))))


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(np.concatenate(list(text_subwords(text))), return_counts=True)
    return buckets, counts.astype(np.int32)


def train(texts: list[str | None], toxic: np.ndarray, seed: int = 1) -> Model:
    """Fit vectors and softmax by full-batch Adam; without labels of both kinds every score is their share."""
    bags = [_bag(text) for text in texts]
    counts, documents, toxic_documents = np.zeros((3, BUCKETS))
    for (buckets, n), label in zip(bags, toxic, strict=True):
        counts[buckets] += n
        documents[buckets] += 1
        toxic_documents[buckets] += label
    rate = toxic.mean() if len(toxic) else 0.0
    chance = np.sqrt(documents * rate * (1 - rate) * (1 - documents / max(len(texts), 1))) + 1e-9
    known = (documents >= LEAST_DOCUMENTS) & (np.abs(toxic_documents - rate * documents) >= LEAST_SIGNAL * chance)
    weights = (known * RARITY / (RARITY + counts / max(counts.sum(), 1))).astype(np.float32)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3))
    bias = np.log(share / (1 - share))
    if len(set(toxic.tolist())) < 2:
        return Model(weights, np.zeros(BUCKETS, np.float32), bias)
    bags = [(b[known[b]], n[known[b]]) for b, n in bags]
    doc = np.repeat(np.arange(len(bags)), [len(b) for b, _ in bags])
    used = np.flatnonzero(known)
    bucket = np.searchsorted(used, np.concatenate([b for b, _ in bags]))
    mass = np.concatenate([n * weights[b] for b, n in bags]).astype(np.float32)
    mass /= np.maximum(np.bincount(doc, mass, len(bags)), 1e-9)[doc]
    random = np.random.default_rng(seed)
    # softmax over two classes depends on the difference of their rows only
    state = [random.normal(0, 0.1, (len(used), DIMENSIONS)), random.normal(0, 1.0, DIMENSIONS), np.array([bias])]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    for step in range(1, STEPS + 1):
        vectors, row, offset = state
        side = np.bincount(doc, mass * (vectors @ row)[bucket], len(bags)) + offset[0]
        error = (1 / (1 + np.exp(-np.clip(side, -50, 50))) - toxic) / len(bags)
        pull = np.bincount(bucket, mass * error[doc], len(used))
        gradients = [np.outer(pull, row), vectors.T @ pull, np.array([error.sum()])]
        for s, g, m, v in zip(state, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            s -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9) + RATE * DECAY * s
    vectors, row, offset = state
    parts = np.zeros(BUCKETS, np.float32)
    parts[used] = weights[used] * (vectors @ row)
    return Model(weights, parts, float(offset[0]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Train on at most ``rows`` documents that ``labels`` (doc_id, toxic) has a label for, chosen by a hash of doc_id."""
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    # a doc_id that many rows share must not widen the sample
    sample = found.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).collect()
    return train([r.text for r in sample], np.array([r.toxic for r in sample], np.int64))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, over whole texts.  Null and empty texts get the model's bias."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the documents, by checksum of their id, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5 == 0
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
