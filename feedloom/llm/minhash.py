"""Near-duplicate documents by MinHash bands, confirmed on whole shingle sets.

1. Every document's set of word shingles gets many universal hash minima;
   consecutive minima form bands. Documents with equal sets are one class
   and go on as one representative.
2. Representatives that share any band are linked to the smallest one in
   the band; connected components of these links are candidate groups. Two
   sets at the threshold miss each other in every band with a chance below
   ``MISS``.
3. Inside a candidate group all pairs are compared on full sets, as matrix
   products inside tasks. A group above the cell bounds is cut into parts
   and every pair of parts is a cell of its own, so no task holds an
   unbounded group. A cell returns links that span its components, not
   every pair.
4. Connected components of the confirmed links give the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.llm.words import blocks, gram_hashes, mix, without
from feedloom.session import saved
from feedloom.sources.tables import read_table

BAND_ROWS = 5
MISS = 1e-6
# Bounds of one comparison cell: shingles in all and documents.
CELL_SHINGLES = 2_000_000
CELL_DOCUMENTS = 2_000
_COLUMNS = 2_048


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text of fewer words than
    a shingle is one shingle; a null text or one without words has none."""
    for block in blocks(texts):
        hashes = block.hashes(lower=True)
        grams = gram_hashes(hashes, words)
        for a, z in zip(block.bounds[:-1], block.bounds[1:]):
            if z - a >= words:
                yield np.unique(grams[a : z - words + 1])
            elif z > a:
                yield gram_hashes(hashes[a:z], z - a)
            else:
                yield np.zeros(0, np.uint64)


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with a chance
    of at most ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _signatures(words: int, bands: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))]
    )
    draw = np.random.Generator(np.random.PCG64(8))
    factor = draw.integers(0, 2**32, bands * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
    shift = draw.integers(0, 2**32, bands * BAND_ROWS, dtype=np.uint32)
    place = draw.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
    number = np.arange(bands, dtype=np.uint64) << np.uint64(40)

    def minima(x: np.ndarray) -> np.ndarray:
        low = (x >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(factor), 2**32 - 1, np.uint32)
        for i in range(0, len(low), 4096):
            values = factor[:, None] * low[None, i : i + 4096]
            values += shift[:, None]
            np.minimum(least, values.min(1), out=least)
        rows = least.astype(np.uint64).reshape(bands, BAND_ROWS)
        return mix((rows * place).sum(1, dtype=np.uint64) + number).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, keys = [], [], [], []
            for x in shingle_sets(batch.column(1), words):
                counts.append(len(x))
                first.append(x.sum(dtype=np.uint64).view(np.int64))
                second.append(mix(x ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))
                keys.append(minima(x) if len(x) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                schema=schema,
            )

    return run


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it reaches over pairs with
    100 * intersection >= percent * union."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + _COLUMNS, _COLUMNS))
    for a, z in zip(edges[:-1], edges[1:]):
        part = np.zeros((n, _COLUMNS), np.float32)
        part[owner[a:z], column[a:z] % _COLUMNS] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    least = np.arange(n)
    while True:
        now = np.array([least[row].min() for row in linked])
        if (now == least).all():
            return least
        least = now


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), batch.column("parts"), sets], names=["doc_id", "component", "parts", "shingles"]
            )

    return run


def _compare(percent: int):
    def links(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        if len(ids) > 1:
            for i, root in enumerate(links_within(sets, percent)):
                if i != root:
                    yield ids[i], ids[root]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []
        for batch in batches:
            found = []
            for now, doc_id, shingles in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if now != cell:
                    found += links(ids, sets)
                    cell, ids, sets = now, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles, np.uint64))
            yield _pairs(found)
        yield _pairs(list(links(ids, sets)))

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose shingle sets overlap by ``percent`` of
    their union or more, directly or over other documents.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are not
    read. Words are lower-cased (A-Z) runs of non-space characters. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest doc_id of the class) and ``kept`` (the row is
    that document). Texts that are null, empty or blank have no shingles and
    link with nothing; an empty table gives an empty result. Rows repeated
    with the same doc_id fall in one class and are all marked alike; a null
    doc_id is kept only if no other row of its class has an id.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signatures = saved(
        documents.mapInArrow(
            _signatures(words, band_count(percent)), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
        ),
        "signatures",
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = signatures.where("n_shingles > 0")
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    members = (
        filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    centres = members.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last")
    groups = connected_components(
        members.join(centres, "band").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    ).withColumnRenamed("node", "doc_id")

    groups = groups.join(filled.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id")
    sizes = groups.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / CELL_SHINGLES), F.ceil(F.count(F.lit(1)) / CELL_DOCUMENTS)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    cells = (
        documents.join(groups.join(sizes, "component").select("doc_id", "component", "parts"), "doc_id")
        .mapInArrow(_sets(words), "doc_id bigint, component bigint, parts int, shingles binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("component", F.least(part, "other"), F.greatest(part, "other")).alias("cell"), "doc_id", "shingles")
    )
    links = cells.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(_compare(percent), "a bigint, b bigint")
    found = connected_components(links).select(F.col("node").alias("first"), "component")

    classes = classes.join(found, "first", "left").select(*same_set, F.coalesce("component", "first").alias("class_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return signatures.select("doc_id", *same_set).join(classes, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that :func:`near_duplicates` does not
    keep; one document of each class stays."""
    return without(documents, near_duplicates(documents, words, percent).where("not kept").select("doc_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the documents table: shingles of three
    words, 85 % of the union."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
