"""Near-duplicate documents: a join on n-gram Jaccard similarity by signature trees.

A document is the set of its word shingles.  Equal sets are one set from the start.

1. Every set gets ``BANDS`` keys, each made of ``ROWS`` minimum hashes.  Sets without a key in common
   with another are done.  Two sets of similarity 0.75 share none with a chance of
   (1 - 0.75**ROWS)**BANDS, 2 in a billion.
2. Within each key's group, signature trees (``rivulet.llm.signature_tree``) give the pairs that can
   reach the similarity, and the exact overlap of the shingles decides them.
3. That happens in three passes.  Two pair each set with its likeliest partner only, which connects
   nearly all groups of copies.  The last tries every pair that the trees leave between sets
   that are not connected yet, and stops at those that connect them.  So a group of n copies
   gives about n links, and none is missed that would join two classes.

Large groups are cut into chunks: pairs of chunks are separate tasks, and no task holds a whole group.  Chunks of one
component are not paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.shingles import constants, mix, set_id, shingle_sets
from rivulet.llm.signature_tree import bitmap, fold, similar_pairs
from rivulet.llm.tables import read_table
from rivulet.plans.io import materialize

WORDS = 5
PERCENT = 75
BANDS, ROWS = 24, 2
FIRST_BANDS = 8
# Sets of one key's group that are compared in one piece.
CHUNK = 1024
# Bitmaps have at least four bits per shingle; sets of up to SMALLEST << class shingles are in a class.
SMALLEST, CLASSES = 64, 10
TEXTS_AT_ONCE = 256
# The documents of one class are joined with its id in this many places.
SPREAD = 8

_FACTORS = constants(BANDS * ROWS, 4)
_BAND = constants(BANDS, 5)
_ROW = constants(ROWS, 6)


def _size_class(size: int) -> int:
    return min(CLASSES - 1, ((size - 1) // SMALLEST).bit_length())


def _keys(hashes: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, np.multiply.outer(hashes[at:at + 4096], _FACTORS).min(axis=0))
    return mix((least.reshape(BANDS, ROWS) * _ROW).sum(axis=1, dtype=np.uint64) + _BAND).view(np.int64)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    texts = batch.column("text")
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        part = texts.slice(at, TEXTS_AT_ONCE).to_pylist()
        yield from shingle_sets([(text or "").encode() for text in part], WORDS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, set_id, n_shingles, keys)."""
    for batch in batches:
        ids, sizes, keys = [], [], []
        for hashes in _sets(batch):
            ids.append(set_id(hashes))
            sizes.append(len(hashes))
            keys.append(_keys(hashes) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "set_id", "n_shingles", "keys"])


def _signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(wanted, text) to the set's bitmap and shingle hashes, where the text has the wanted set."""
    for batch in batches:
        wanted = batch.column("wanted").to_pylist()
        rows = [(want, len(h), _keys(h), _size_class(len(h)),
                 bitmap(h, 4 * SMALLEST << _size_class(len(h))).tobytes(), h.tobytes())
                for want, h in zip(wanted, _sets(batch), strict=True) if set_id(h) == want]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.list_(pa.int64())), pa.array(columns[3], pa.int32()),
             pa.array(columns[4], pa.binary()), pa.array(columns[5], pa.binary())],
            ["set_id", "n_shingles", "keys", "size_class", "bitmap", "hashes"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that no cell is split between two of them."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        begin = int(np.searchsorted(cells, cells[-1]))
        if begin or (kept and kept[-1].column("cell")[-1].as_py() != cells[0]):
            yield pa.Table.from_batches([*kept, batch.slice(0, begin)]) if begin else pa.Table.from_batches(kept)
            kept = []
        kept.append(batch.slice(begin))
    if kept:
        yield pa.Table.from_batches(kept)


def _candidates(cells: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, and the pairs of them that the trees of their cells leave, the likeliest first."""
    classes = cells.column("cell_class").to_numpy()
    for size_class in np.unique(classes):
        # all bitmaps of a class have the same length
        rows = cells.filter(pa.array(classes == size_class))
        bits = 4 * SMALLEST << int(size_class)
        maps = np.stack([fold(np.frombuffer(m, np.uint64), bits) for m in rows.column("bitmap").to_pylist()])
        cell, side = rows.column("cell").to_numpy(), rows.column("side").to_numpy()
        sizes, two_sided = rows.column("n_shingles").to_numpy(), rows.column("two_sided").to_numpy()
        starts = np.append(True, (np.diff(cell) != 0) | (np.diff(side) != 0))
        first = np.flatnonzero(starts)
        # a cell of two chunks has two trees side by side, which are walked together
        beside = np.append(cell[first[1:]] == cell[first[:-1]], False)
        alone = np.flatnonzero(~two_sided[first])
        paired = np.flatnonzero(two_sided[first] & beside)
        i, j, overlap = similar_pairs(np.cumsum(starts) - 1, maps, sizes, rows.column("label").to_numpy(),
                                      (np.append(alone, paired), np.append(alone, paired + 1)), PERCENT)
        order = np.argsort(-overlap / (sizes[i] + sizes[j]), kind="stable")
        yield rows, i[order], j[order]


def _best_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set its likeliest partner among those before it in its cell."""
    for cells in _whole_cells(batches):
        for rows, i, j in _candidates(cells):
            _, best = np.unique(j, return_index=True)
            ids = rows.column("set_id").to_numpy()
            a, b = ids[i[best]], ids[j[best]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that have any partner left."""
    for cells in _whole_cells(batches):
        for rows, i, j in _candidates(cells):
            yield from rows.take(pa.array(np.union1d(i, j))).to_batches()


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that are similar enough, as many as connect what is connected in each cell."""
    for cells in _whole_cells(batches):
        for rows, i, j in _candidates(cells):
            hashes, ids = rows.column("hashes").combine_chunks(), rows.column("set_id").to_numpy()
            roots = {label: label for label in rows.column("label").to_pylist()}
            labels = rows.column("label").to_pylist()
            found = []
            for x, y in zip(i.tolist(), j.tolist(), strict=True):
                a, b = _root(roots, labels[x]), _root(roots, labels[y])
                if a != b and _similar_enough(hashes[x], hashes[y]):
                    roots[a] = b
                    found.append((int(ids[x]), int(ids[y])))
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _root(roots: dict[int, int], label: int) -> int:
    while roots[label] != label:
        roots[label] = label = roots[roots[label]]
    return label


def _similar_enough(a: pa.Scalar, b: pa.Scalar) -> bool:
    x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= PERCENT * (len(x) + len(y) - shared)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets are similar enough."""
    for batch in batches:
        kept = [_similar_enough(x, y) for x, y in zip(batch.column("hashes_a"), batch.column("hashes_b"), strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _memberships(sets: DataFrame, bands: int, *more: str) -> DataFrame:
    """A row for each key of each set.  Sets that smaller ones of the class below can match are in both classes."""
    size_class = F.col("size_class")
    smaller = (size_class > 0) & (F.col("n_shingles") * PERCENT <= 100 * F.expr(
        f"shiftleft({SMALLEST}L, greatest(size_class - 1, 0))"))
    classes = F.when(smaller, F.array(size_class, size_class - 1)).otherwise(F.array(size_class))
    return (sets.select("set_id", "n_shingles", *more, F.explode(classes).alias("cell_class"),
                        F.slice("keys", 1, bands).alias("keys"))
            .select("set_id", "n_shingles", "cell_class", *more, F.explode("keys").alias("key"))
            .withColumn("key", F.xxhash64("key", "cell_class")))


def _labelled_members(sets: DataFrame, roots: DataFrame | None, bands: int) -> DataFrame:
    """A row for each key of each set, with the component that the set is in so far as ``label``."""
    labelled = sets.select("set_id", "n_shingles", "size_class", "keys")
    if roots is None:
        labelled = labelled.withColumn("label", F.col("set_id"))
    else:
        labelled = (labelled.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .withColumn("label", F.coalesce("root", "set_id")))
    return _memberships(labelled, bands, "label")


def _chunks(rows: Column) -> Column:
    return F.ceil(rows / CHUNK).cast("long")


def _cells_by_chunk(members: DataFrame) -> DataFrame:
    """Each key's group in cells of about CHUNK sets, where any two components meet in it."""
    groups = (members.groupBy("key")
              .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n"))
              .where("low <> high").select("key", _chunks(F.col("n")).alias("chunks")))
    chunk = F.pmod(F.xxhash64("set_id", "key"), F.col("chunks"))
    return members.join(groups, "key").select(
        "set_id", "label", "cell_class", "n_shingles", F.xxhash64("key", chunk).alias("cell"), F.lit(0).alias("side"),
        F.lit(False).alias("two_sided"))


def _cells_of_all_pairs(members: DataFrame) -> DataFrame:
    """Cells in which every two sets of a key's group meet that are of different components.

    A component with many sets in a group has chunks of its own, which don't meet each other; all others share chunks.
    So a group of n sets of one component and a few others gives about n rows, not all pairs of chunks.
    """
    counts = members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    large = F.col("n") >= CHUNK // 2
    groups = (counts.groupBy("key")
              .agg(F.min("label").alias("low"), F.max("label").alias("high"),
                   _chunks(F.coalesce(F.sum(F.when(~large, F.col("n"))), F.lit(0))).alias("chunks"),
                   F.collect_list(F.when(large, F.struct("label", _chunks(F.col("n")).alias("chunks")))).alias("large"))
              .where("low <> high").drop("low", "high"))
    shared = F.when(F.col("chunks") > 0, F.array(F.struct(F.lit(None).cast("long").alias("label"), F.col("chunks"))))
    placed = (members.join(groups, "key")
              .withColumn("own", F.filter("large", lambda part: part["label"] == F.col("label")))
              .withColumn("alone", F.size("own") > 0)
              .withColumn("chunk", F.pmod(F.xxhash64("set_id", "key"),
                                          F.when(F.col("alone"), F.get("own", F.lit(0))["chunks"]).otherwise(F.col("chunks"))))
              .withColumn("here", F.xxhash64(F.when(F.col("alone"), F.col("label")), "chunk"))
              .withColumn("other", F.explode(F.concat(F.filter("large", lambda part: part["label"] != F.col("label")),
                                                      F.coalesce(shared, F.array().cast("array<struct<label:long,chunks:long>>")))))
              .withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other.chunks") - 1)))
              .withColumn("there", F.xxhash64("other.label", "place")))
    return placed.select(
        "set_id", "label", "cell_class", "n_shingles",
        F.xxhash64("key", F.least("here", "there"), F.greatest("here", "there")).alias("cell"),
        (F.col("here") > F.col("there")).cast("int").alias("side"), (F.col("here") != F.col("there")).alias("two_sided"))


def _with_bitmaps(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """The cells' rows sorted for the trees."""
    return _by_cell(cells.join(sets.select("set_id", "bitmap"), "set_id"))


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "side", "n_shingles", "set_id")


def _links_to_best(sets: DataFrame, roots: DataFrame | None, bands: int) -> DataFrame:
    """Links (a, b) between sets and their likeliest partners."""
    pairs = _with_bitmaps(_cells_by_chunk(_labelled_members(sets, roots, bands)), sets).mapInArrow(
        _best_partners, "a long, b long").distinct()
    hashes = sets.select("set_id", "hashes")
    both = pairs.join(hashes.toDF("a", "hashes_a"), "a").join(hashes.toDF("b", "hashes_b"), "b")
    return both.select("a", "b", "hashes_a", "hashes_b").mapInArrow(_verify, "a long, b long")


def _remaining_links(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Links that connect components wherever any two of their sets are similar enough."""
    cells = _with_bitmaps(_cells_of_all_pairs(_labelled_members(sets, roots, BANDS)), sets)
    left = cells.mapInArrow(_with_partners, cells.schema)
    return _by_cell(left.join(sets.select("set_id", "hashes"), "set_id")).mapInArrow(_links, "a long, b long")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to.  Null and empty texts, and those of white
    space, have no shingles and link to nothing.  Repeated rows are equal texts and stay rows of
    their own.  Rows without a doc_id only link to equal texts.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(spark, docs.mapInArrow(
        _sketch, "doc_id long, set_id long, n_shingles long, keys array<long>"), "near_duplicates", "sketches")
    with_words = sketches.where("n_shingles > 0").withColumn("size_class", _native_size_class())
    members = _memberships(with_words, BANDS)
    shared = (members.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
              .where("low <> high").select("key"))
    candidates = members.join(shared, "key", "left_semi").select("set_id").distinct()
    wanted = (with_words.join(candidates, "set_id", "left_semi").groupBy("set_id")
              .agg(F.min("doc_id").alias("doc_id")).withColumnRenamed("set_id", "wanted"))
    sets = materialize(spark, docs.join(wanted, "doc_id").select("wanted", "text").mapInArrow(
        _signature, "set_id long, n_shingles long, keys array<long>, size_class int, bitmap binary, hashes binary")
        .dropDuplicates(["set_id"]), "near_duplicates", "sets")

    roots = None
    for find in (lambda: _links_to_best(sets, None, FIRST_BANDS), lambda: _links_to_best(sets, roots, BANDS),
                 lambda: _remaining_links(sets, roots)):
        links = materialize(spark, find(), "near_duplicates", "links")
        roots = connected_components(spark, links if roots is None else roots.toDF("a", "b").union(links))

    rooted = (sketches.select("doc_id", "n_shingles", "set_id")
              .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    smallest = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (rooted.withColumn("salt", F.pmod(F.xxhash64("doc_id", F.lit("class")), F.lit(SPREAD)).cast("int"))
            .join(smallest, ["root", "salt"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def _native_size_class() -> Column:
    """``_size_class`` of n_shingles as a column."""
    bits = F.length(F.bin(F.expr(f"(n_shingles - 1) div {SMALLEST}")))
    return F.when(F.col("n_shingles") <= SMALLEST, 0).otherwise(F.least(bits, F.lit(CLASSES - 1))).cast("int")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` without near duplicates: of each class the row with the smallest doc_id stays.

    Expects distinct doc_ids, as after the removal of exact copies; columns are unchanged.
    """
    classes = near_duplicate_classes(spark, docs)
    dropped = classes.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark, read_table(spark, folder, "documents"))
