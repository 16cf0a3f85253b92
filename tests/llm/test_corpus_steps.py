"""Personal data, stored slot maps and the corpus stages against plain Python, over rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import personal_data, sharding
from rivulet.session import checkpoint_root, local_session

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def spark():
    session = local_session(8, "rivulet-tests")
    checkpoint_root(session)
    return session


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern) in enumerate(BASE.items())
             for m in re.finditer(pattern, text) if confirmed(kind, m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_base_spans_equal_a_plain_search(spark):
    draw = random.Random(8)
    parts = ["a@b.cd", "x.y@z", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (714) 555-9345", "é🎉",
             "@", ".", "+", "-", " ", " ", "7", "12", "word", "\n", "call 714 555-9345", "DE89370400440532013000"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(1500)]
    texts += ["", None, "a@b.cd " * 700 + "1.2.3.4 " * 700, "9" * 20_000, "a" * 20_000 + "@", "+1" + "(" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        assert [(s.start, s.end, s.kind) for s in row.base_spans] == plain_spans(row.text or ""), row.text
        more = [s for s in row.spans if s.kind not in BASE]
        assert len(row.spans) == len(row.base_spans) + len(more)
        assert not any(b.start < m.end and m.start < b.end for m in more for b in row.base_spans)


def test_credentials_and_context_nearby(spark):
    secret = "0123456789abcdef0123"  # made up for the test
    texts = {f'é token = "{secret}" x': "credential:2:31", f"API-KEY:{secret}": "credential:0:28", "token = something": "",
             f"the token {secret}": "", "password: see-the-page-on-passwords": "",
             "call 714 555-9345, 714 555-9346": "national_phone:5:17,national_phone:19:31",
             "call" + " " * 37 + "714 555-9345": "", "714 555-9345 " + "." * 30 + " fax": "national_phone:0:12"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal_data.find_personal_data(docs).select("text", personal_data.written("spans")).collect()
    assert {r[0]: r[1] for r in got} == texts


def test_only_moved_slots_change_shard(spark, tmp_path):
    def slotted(first, last):
        docs = spark.range(first, last).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 1).alias("size"))
        return sharding.virtual_slots(docs, F.col("doc_id"), F.xxhash64("doc_id"), F.col("size"))

    folder = str(tmp_path / "map")
    before = sharding.assign_slots(sharding.slot_bytes(slotted(0, 3000)), 16)
    sharding.store_map(spark, before, folder, 1)
    assert sharding.latest_map(spark, folder) == (1, before)
    for version, last, shards in ((2, 9000, 16), (3, 9000, 17)):
        rows = slotted(0, last)
        edited = sharding.edit_map(rows, folder, shards)
        after = {r.virtual_slot: r.shard for r in edited.collect()}
        assert sharding.latest_map(spark, folder) == (version, after)
        assert rows.join(edited, "virtual_slot").count() == last
        loads = Counter()
        for slot, size in sharding.slot_bytes(rows).items():
            loads[after[slot]] += size
        assert len(loads) == shards and max(loads.values()) < 1.05 * min(loads.values())
        moved = sum(after[slot] != shard for slot, shard in before.items())
        assert moved < len(before) / 4
        before = after
    with pytest.raises(ValueError):
        sharding.edit_map(slotted(0, 10), folder, 16)


def made_up_documents() -> list[tuple]:
    draw = random.Random(9)
    words = ["the", "of", "and", "to", *("".join(draw.choices("abdeiklmnorst", k=6)) for _ in range(900))]
    rows = []
    for i in range(60):
        text = [draw.choice(words[:4]) if k % 4 == 0 else draw.choice(words) for k in range(120)]
        near = [*text[:60], "edited", *text[61:]]
        rows += [" ".join(text)] * (1 + i % 3) + [" ".join(near)] * (i % 2)
    rows += [None, "", "too short"]
    return [(i, text, "en", ["a", "b", None][i % 3], len(text or "")) for i, text in enumerate(rows)]


def test_stages_of_the_corpus(spark, tmp_path):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(str(tmp_path / name))
        docs, before = spark.read.parquet(str(tmp_path / name)), docs
        kept[name] = docs.collect()
        assert name == "piece encoding" or docs.columns == before.columns
    assert {r.doc_id for r in kept["quality rules"]} == {row[0] for row in rows[:-3]}

    copies = defaultdict(list)
    for row in rows[:-3]:
        copies[row[1]].append(row[0])
    assert sorted(r.doc_id for r in kept["exact copies"]) == sorted(map(max, copies.values()))

    assert len(kept["near duplicates"]) == 60
    assert {r.doc_id for r in kept["near duplicates"]} <= {r.doc_id for r in kept["exact copies"]}
    mixed = Counter(r.doc_id for r in kept["source mixing"])
    assert mixed.keys() <= {r.doc_id for r in kept["near duplicates"]} and max(mixed.values()) <= 3
    assert Counter(r.doc_id for r in kept["piece encoding"]) == mixed
