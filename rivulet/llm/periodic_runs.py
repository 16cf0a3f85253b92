"""Periodic runs: stretches of a text that repeat the same words over and over, as loops of a model or a template do.

A run has a smallest period ``p`` (words ``p`` apart are identical), goes on for at least ``LEAST_WORDS`` words and
``LEAST_PERIODS`` periods, and no neighbouring word extends it.  Runs are found by pattern matching within the text:

1. The text is cut into blocks of 8, 16, 32 ... words.  A run of period ``p`` holds a whole block of the size next below
   ``p``, and the block occurs again ``p`` words later.
2. The block's next occurrences come from a wavelet tree over the suffix array (``rivulet.llm.suffix_index``).
   Those in a window as long as the block are equally spaced, so the first, the last and the number of them tell all.
   Three or more mean that the block has a small period itself; the ends of the stretches with
   that small period are then as far apart as the ends of two turns of the run.
3. Each candidate period is extended both ways from its block and kept if the stretch is long enough.

Short documents share one index, parted by numbers that occur once; the work grows with the words times the logarithm
of the longest document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.suffix_index import SuffixIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_PERIODS = 24, 3
# The smallest block, a third of the shortest run.
BLOCK_LEVEL = 3
# Documents share an index up to this number of words.
WORDS_AT_ONCE = 100_000


def _candidates(index: SuffixIndex, level: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``2**level`` symbols, and how far behind them a run may repeat them: from ``low`` to twice the block."""
    size = 1 << level
    window = min(size, 2 * size - low)
    blocks = np.arange(0, len(index.order) - size, size)
    begin, end = index.range_of(level, blocks)
    repeated = end - begin > 1
    blocks, begin, end = blocks[repeated], begin[repeated], end[repeated]
    before = index.tree.count_below(begin, end, np.minimum(blocks + low, len(index.order)))
    times = index.tree.count_below(begin, end, np.minimum(blocks + low + window, len(index.order))) - before
    near = times > 0
    blocks, begin, end, before, times = (x[near] for x in (blocks, begin, end, before, times))
    first = index.tree.smallest(begin, end, before)
    last = index.tree.smallest(begin, end, before + times - 1)
    many = times > 2
    at, other = blocks[many], first[many]
    step = (last[many] - other) // (times[many] - 1)
    starts = (other - index.agree_before(other, other + step)) - (at - index.agree_before(at, at + step))
    ends = (other + index.agree_after(other, other + step)) - (at + index.agree_after(at, at + step))
    blocks = np.concatenate((blocks, blocks, at, at))
    periods = np.concatenate((first, last, other, other)) - blocks
    periods[len(periods) - 2 * len(at):] = np.concatenate((starts, ends))
    return blocks[periods > 0], periods[periods > 0]


def find_runs(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, length and smallest period of every run, by document and start.

    A document is an array of word numbers.
    """
    words = 1 + max((int(d.max()) for d in documents if len(d)), default=0)
    symbols = np.concatenate([part for i, d in enumerate(documents) for part in (d, [words + i])])
    longest = max(len(d) for d in documents) // LEAST_PERIODS
    found = [np.empty((3, 0), np.int64)]
    if longest >= 1 << BLOCK_LEVEL:
        index = SuffixIndex(symbols.astype(np.int64), max(longest, 1 << BLOCK_LEVEL))
        for level in range(BLOCK_LEVEL, len(index.names)):
            for low in (1, 1 << level) if level == BLOCK_LEVEL else (1 << level,):
                blocks, periods = _candidates(index, level, low)
                inside = blocks + periods < len(symbols)
                blocks, periods = blocks[inside], periods[inside]
                start = blocks - index.agree_before(blocks, blocks + periods)
                end = blocks + periods + index.agree_after(blocks, blocks + periods)
                long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
                found.append(np.stack((start[long], end[long] - start[long], periods[long])))
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # a multiple of the smallest period gives the same stretch once more
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    begins = np.cumsum([0, *[len(d) + 1 for d in documents]])
    document = np.searchsorted(begins, start[new], side="right") - 1
    return document, start[new] - begins[document], length[new], period[new]


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return " ".join([word for word, inside in zip(words, np.cumsum(change[:-1]).tolist(), strict=True) if not inside])


def _batches_of_words(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[str]]]]:
    """The words of the documents of a batch, several at once, with the place of the first."""
    begin, total, held = 0, 0, []
    for at, text in enumerate(batch.column("text")):
        held.append(WORD.findall(text.as_py() or ""))
        total += len(held[-1])
        if total >= WORDS_AT_ONCE or at == batch.num_rows - 1:
            yield begin, held
            begin, total, held = at + 1, 0, []


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, documents in _batches_of_words(batch):
            number = defaultdict(count().__next__).__getitem__
            coded = [np.fromiter(map(number, words), np.int64, len(words)) for words in documents]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in documents]
            for document, *run in zip(*(x.tolist() for x in find_runs(coded)), strict=True):
                runs[document].append(tuple(run))
            texts = [_collapsed(words, own) if own else " ".join(words)
                     for words, own in zip(documents, runs, strict=True)]
            rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(begin, len(documents)).cast(pa.int64()), pa.array(rows, RUNS),
                 pa.array([_strongest(own) for own in runs], RUN), pa.array(texts, pa.string())],
                ["doc_id", "runs", "strongest", "collapsed"])


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = pa.list_(RUN)


def _strongest(runs: list[tuple[int, int, int]]) -> dict | None:
    """The run that repeats most often; of equals the first, then that of the smallest period."""
    if not runs:
        return None
    start, length, period = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]))
    return {"start": start, "length": length, "period": period}


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, strongest, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` holds start (a word's number from 0), length and period of each run in words, by start; ``strongest``
    is the one with most periods, null without runs.  ``collapsed`` is the text with each run cut to its
    first period and its words parted by single spaces.  Null, empty and blank texts have no runs and collapse to
    an empty text.  Repeated rows stay rows of their own, other columns are not looked at, and very long texts are
    searched whole.
    """
    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(
        _runs_of_texts, f"doc_id long, runs array<{run}>, strongest {run}, collapsed string")


def run_lines(runs: str) -> Column:
    """The runs of an array column as lines ``start,length,period``."""
    return F.array_join(F.transform(runs, lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of all runs and of the collapsed text of every row of ``docs``."""
    found = periodic_runs(docs)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length",
        "strongest.period", F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(run_lines("runs"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
