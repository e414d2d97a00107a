"""Removal of passages that an earlier document already holds.

A window is ``length`` consecutive words of one document. Windows meet in
shards by their hash; a shard knows, for every window, the smallest doc_id
that holds it. Each document then gets the windows it shares with a smaller
doc_id, and every maximal run of words under such windows is removed.

Batches keep only the smallest holder of a window and settle the rest
themselves, so a passage that a third of all documents share reaches its
shard once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import blocks, gram_hashes
from feedloom.session import saved
from feedloom.sources.tables import read_table

LENGTH = 13
# Windows that a task judges at a time before they meet in shards.
PORTION = 2_000_000
# Rows without a doc_id come after all others.
_LAST = 2**63 - 1


def _windows(length: int, shards: int):
    """Per portion of a batch and shard: the distinct windows with their
    smallest holder; holders known to come later are ``settled``."""

    def judged(hashes: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order], owners[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new)
        another = np.append(True, new[1:] | (owners[1:] != owners[:-1]))
        later = another & (owners != np.repeat(owners[first], np.diff(np.append(first, len(hashes)))))
        yield from _packed(hashes[first], owners[first], (hashes[first] % np.uint64(shards)).astype(np.int32), False)
        yield from _packed(hashes[later], owners[later], (owners[later] % shards).astype(np.int32), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners, held = [], [], 0
        for batch in batches:
            ids = batch.column("place").to_numpy()
            for block in blocks(batch.column("text")):
                grams = gram_hashes(block.hashes(), length)
                count = np.maximum(np.diff(block.bounds) - length + 1, 0)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                hashes.append(grams[np.repeat(block.bounds[:-1], count) + within])
                owners.append(np.repeat(ids[block.first : block.first + len(count)], count))
                held += len(within)
                if held >= PORTION:
                    yield from judged(np.concatenate(hashes), np.concatenate(owners))
                    hashes, owners, held = [], [], 0
        if held:
            yield from judged(np.concatenate(hashes), np.concatenate(owners))

    return run


def _packed(hashes: np.ndarray, owners: np.ndarray, shard: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((owners, shard))
    hashes, owners, shard = hashes[order], owners[order], shard[order]
    edges = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
    for a, z in zip(edges[:-1], edges[1:]):
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard[a]], pa.int32()), pa.array([settled]), pa.array([hashes[a:z].tobytes()], pa.binary()), pa.array([owners[a:z].tobytes()], pa.binary())],
            names=["shard", "settled", "windows", "places"],
        )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(windows, places) of one shard after the other, from sorted rows."""
    shard, parts = None, []
    for batch in batches:
        for now, _, windows, places in zip(*(batch.column(k) for k in range(4))):
            if now.as_py() != shard and parts:
                yield tuple(np.concatenate(x) for x in zip(*parts))
                parts = []
            shard = now.as_py()
            parts.append((np.frombuffer(windows.as_buffer(), np.uint64), np.frombuffer(places.as_buffer(), np.int64)))
    if parts:
        yield tuple(np.concatenate(x) for x in zip(*parts))


def _held_before(shards: int):
    """Windows that a smaller place holds, packed by the later place; those
    settled before pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled = []

        def open_rows() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                settled.append(batch.filter(batch.column("settled")))
                yield batch.filter(pc.invert(batch.column("settled")))

        for hashes, owners in _shards(open_rows()):
            yield from settled
            settled.clear()
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            later = owners != np.repeat(np.minimum.reduceat(owners, first), np.diff(np.append(first, len(hashes))))
            yield from _packed(hashes[later], owners[later], (owners[later] % shards).astype(np.int32), True)
        yield from settled

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each place that shares windows with a smaller one."""
    for hashes, owners in _shards(batches):
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
        edges = np.append(np.flatnonzero(np.append(True, owners[1:] != owners[:-1])), len(owners))
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners[edges[:-1]], pa.int64()), pa.array([hashes[a:z].tobytes() for a, z in zip(edges[:-1], edges[1:])], pa.binary())],
            names=["place", "windows"],
        )


def _cut(length: int):
    """The words of each text that no window held before covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, total, removed, kept, spans = batch.column("windows"), [], [], [], []
            for block in blocks(batch.column("text")):
                grams = None
                for i, (a, z) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
                    held, gone, words = known[block.first + i], np.zeros(z - a, bool), block.words(i)
                    if held.is_valid and z - a >= length:
                        grams = gram_hashes(block.hashes(), length) if grams is None else grams
                        mine = np.frombuffer(held.as_buffer(), np.uint64)
                        hit = np.isin(grams[a : z - length + 1], mine)
                        depth = np.zeros(z - a + 1, np.int64)
                        depth[: len(hit)] += hit
                        depth[length : length + len(hit)] -= hit
                        gone = np.cumsum(depth)[:-1] > 0
                    edge = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                    total.append(z - a)
                    removed.append(int(gone.sum()))
                    spans.append([{"start": int(x), "end": int(y)} for x, y in zip(edge[::2], edge[1::2])])
                    kept.append(b" ".join(w for w, out in zip(words, gone) if not out) if len(edge) else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, _SPANS), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "removed", "kept_text"],
            )

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from every text the passages of ``length`` words or more that a
    document with a smaller doc_id also holds.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are not
    read. Windows are judged on the input, not on what is left of it.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (word spans, end excluded) and ``kept_text`` (kept words
    joined by one space). A null or blank text has no words and keeps ''. A
    passage repeated only inside one document stays, as it does in rows that
    repeat a doc_id; rows with a null doc_id come after all others.
    """
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("place")
    )
    packed = "shard int, settled boolean, windows binary, places binary"
    held = documents.select("place", "text")
    for step in (_windows(length, shards), _held_before(shards)):
        held = held.mapInArrow(step, packed).repartition(shards, "shard").sortWithinPartitions("shard")
    held = saved(held.mapInArrow(_by_document, "place bigint, windows binary"), "repeated-windows")
    return documents.join(held, "place", "left").select("doc_id", "text", "windows").mapInArrow(
        _cut(length), "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as part of a passage of 13 words
    or more seen in a smaller doc_id, and the digest of the kept text."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
