"""Periodic runs, rank-merged byte pairs and token alignment against plain versions, over texts made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from rivulet.llm import periodic_runs, token_alignment, word_bpe
from rivulet.session import checkpoint_root, local_session

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# what the tokenizers treat in ways of their own: white space of all kinds, contractions, special tokens, rare letters
PARTS = [" ", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", " ", "　", "a", "B", "é", "é", "İ", "ß",
         "'s", "'LL", "<|endoftext|>", "<|startoftext|>", "<s>", "<0x41>", "22", "²", "中文", "😀", "_", "!?", "\u0000",
         "​", "ﬁ", "Σ", "the", "The", " of", ".", ",", "wor" * 40]


@pytest.fixture(scope="module")
def spark():
    session = local_session(8, "rivulet-tests")
    checkpoint_root(session)
    return session


def texts() -> list[str | None]:
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randrange(25))) for _ in range(600)]
    return [None, "", " ", "\n", "a▁b", "ab" * 50_000, " " * 300_000, "again and again " * 3000, *made, *made[:50]]


def table(spark, rows: list[str | None]):
    """Documents with repeated ids and further columns whose names the operators use themselves."""
    made = [(i // 2, text, "x", 1) for i, text in enumerate(rows)]
    return spark.createDataFrame(made, "doc_id long, text string, row string, n long").repartition(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- periodic runs ---------------------------------------------------------------------------------------------------

def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period) and end > at:
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def loops() -> list[str | None]:
    draw = random.Random(7)
    made = []
    for _ in range(250):
        words: list[str] = []
        letters = "abcdefghij"[:draw.choice([1, 2, 3, 10])]
        while len(words) < 150:
            turn = draw.choices(letters, k=draw.randrange(1, 30))
            words += (turn * 9)[:draw.randrange(1, 9 * len(turn))]
        made.append(draw.choice([" ", "\n", " \t "]).join(words[:draw.randrange(200)]))
    return [None, "", " \n", "x " * 23, "x " * 24, "x " * 40_000, *made, *made[:5]]


def test_periodic_runs(spark):
    want = Counter()
    for i, text in enumerate(loops()):
        words = WORD.findall(text or "")
        runs = runs_of(words) if len(words) < 1000 else [(0, len(words), 1)]
        inside = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        want[i // 2, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
             sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
             sha(" ".join(w for i, w in enumerate(words) if i not in inside))] += 1
    got = Counter(map(tuple, periodic_runs.run_report(table(spark, loops())).collect()))
    assert got == want
    assert periodic_runs.run_report(table(spark, [])).collect() == []


# --- byte pairs by merge rank ------------------------------------------------------------------------------------------

def test_word_bpe_equals_the_library(spark):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.MODEL))
    want = Counter()
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i // 2, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    got = word_bpe.encode_documents(table(spark, texts())).collect()
    assert Counter((r.doc_id, tuple(r.token_ids), r.decoded) for r in got) == want
    assert word_bpe.encode_documents(table(spark, [])).collect() == []


# --- alignment -----------------------------------------------------------------------------------------------------------

def test_alignment_equals_whole_encodings(spark):
    definition, model = token_alignment.read_models(None, None)
    known = token_alignment.aligner(definition, model)
    first = tokenizers.Tokenizer.from_str(definition)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)

    def ends(ids: list[int], strings: list[bytes]) -> dict[int, int]:
        """Number of tokens up to each byte at which one ends."""
        at, found = 0, {0: 0}
        for count, i in enumerate(ids, 1):
            at += len(strings[i])
            found[at] = count
        return found

    rows = []
    for i, text in enumerate(texts()):
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = f" {text}".encode()
        if not text or not b"".join(known.bytes_a[t] for t in a) == b"".join(known.bytes_b[t] for t in b) == whole:
            rows.append((i // 2, [], [], []))
            continue
        ends_a, ends_b = ends(a, known.bytes_a), ends(b, known.bytes_b)
        common = sorted(ends_a.keys() & ends_b.keys())
        groups = [(a[ends_a[s]:ends_a[e]], b[ends_b[s]:ends_b[e]]) for s, e in zip(common, common[1:])]
        rows.append((i // 2, a, b, groups))
    count = Counter((x[-1], y[-1]) for row in rows for x, y in row[3])
    most: dict[int, int] = {}
    for (_, y), n in count.items():
        most[y] = max(n, most.get(y, 0))
    want = Counter()
    for doc_id, a, b, groups in rows:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want[doc_id, len(a), len(b), sha(text) if text else "", len(links),
             sum(count[link] == most[link[1]] for link in links), sum(count[link] for link in links)] += 1
    columns = ["doc_id", "n_a", "n_b", "groups_sha256", "n_links", "n_best", "count_sum"]
    docs = table(spark, texts())
    assert Counter(map(tuple, token_alignment.align_and_score(docs).select(columns).collect())) == want
    assert token_alignment.align_and_score(table(spark, [])).collect() == []


def test_alignment_with_rare_pairs(spark, monkeypatch):
    """Counts are the same whether pairs reach the documents by shuffle or with the frequent ones."""
    docs = table(spark, texts())
    want = Counter(map(tuple, token_alignment.align_and_score(docs).collect()))
    monkeypatch.setattr(token_alignment, "FREQUENT_PART", 50)
    assert Counter(map(tuple, token_alignment.align_and_score(docs).collect())) == want
