"""The mixed documents hold each row as often as the mix takes it, also where rows are equal."""

import re
from collections import Counter

import pytest

from rivulet.llm import mixing
from rivulet.session import checkpoint_root, local_session


@pytest.fixture(scope="module")
def spark():
    session = local_session(8, "rivulet-tests")
    checkpoint_root(session)
    return session


def test_mix_of_equal_rows(spark):
    rows = [(i // 2, f"word{i // 2} " * (3 + i // 2 % 7), "abc"[i // 2 % 3], "de") for i in range(120)]
    rows += [(500, "other words here", "b", lang) for lang in ("de", "en", None)] + [(501, None, None, None), (502, "", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    taken = Counter()
    for r in mixing.mix_sources(docs).collect():
        taken[r.doc_id] += r.taken
    mixed = mixing.apply_mix(spark, docs)
    assert mixed.columns == docs.columns
    got, words = Counter(map(tuple, mixed.collect())), Counter()
    for row, times in got.items():
        words[row[0]] += times * len(re.findall(r"\S+", row[1]))
    assert got.keys() <= set(rows) and words == +taken
