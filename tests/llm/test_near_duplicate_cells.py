"""Which sets meet in the last pass of the near-duplicate join, and how many rows that takes."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm import near_duplicates
from rivulet.session import checkpoint_root, local_session


@pytest.fixture(scope="module")
def spark():
    session = local_session(8, "rivulet-tests")
    checkpoint_root(session)
    return session


def members(spark, sizes: list[int]):
    """Sets of one key's group, with components of the given sizes."""
    rows = [(i * 100_000 + k, i) for i, size in enumerate(sizes) for k in range(size)]
    return spark.createDataFrame(rows, "set_id long, label long").select(
        "set_id", "label", F.lit(7).cast("long").alias("key"), F.lit(0).alias("cell_class"), F.lit(9).alias("n_shingles"))


@pytest.mark.parametrize("sizes", [[1, 1], [90, 1], [90, 70], [90, 70, 1, 2, 3], [3] * 30 + [40], [5]])
def test_sets_of_different_components_meet(spark, monkeypatch, sizes):
    monkeypatch.setattr(near_duplicates, "CHUNK", 16)
    cells = defaultdict(list)
    for r in near_duplicates._cells_of_all_pairs(members(spark, sizes)).collect():
        cells[r.cell].append(r)
    met = set()
    for rows in cells.values():
        assert len({r.two_sided for r in rows}) == 1
        met |= {(a.set_id, b.set_id) for a in rows for b in rows if a.label < b.label and (not a.two_sided or a.side != b.side)}
    everything = [(r.set_id, r.label) for r in members(spark, sizes).collect()]
    assert met == {(a, b) for a, i in everything for b, j in everything if i < j}


def test_rows_grow_with_the_group(spark):
    for size in (16_000, 64_000):
        assert near_duplicates._cells_of_all_pairs(members(spark, [size, 1])).count() < 1.1 * size
