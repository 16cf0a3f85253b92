"""Text folders keep lines byte for byte; tables read with their declared schemas."""

import os

import pytest

from rivulet.sources.tables import SCHEMAS, read_table
from rivulet.sources.text import read_lines, read_named_lines, write_lines


def test_lines_keep_carriage_returns_tabs_and_empty_lines(spark, scratch):
    # made-up lines for the test, with a carriage return, a tab and an empty line inside
    lines = ["a,b", "", "x\ry", "\tleading tab", "café", "emoji 🙂"]
    folder = os.path.join(scratch, "out")
    write_lines(spark.createDataFrame([(v,) for v in lines], "line string").coalesce(1), folder)
    assert sorted(r.value for r in read_lines(spark, folder).collect()) == sorted(lines)


def test_named_folder_gives_source_file(spark, scratch):
    df = spark.createDataFrame([("a", "dir/one.txt"), ("b", "two.txt")], "value string, file_name string")
    folder = os.path.join(scratch, "named")
    df.repartition("file_name").write.partitionBy("file_name").text(folder)
    got = sorted((r.file_name, r.value) for r in read_named_lines(spark, folder).collect())
    assert got == [("dir/one.txt", "a"), ("two.txt", "b")]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_tables_read_with_declared_schema(spark, odd_dir, name):
    df = read_table(spark, odd_dir, name)
    assert df.schema == SCHEMAS[name]
