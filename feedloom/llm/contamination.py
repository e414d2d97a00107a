"""Training documents that hold copies of benchmark items.

Word n-grams of the items seed the search: a document that holds any n-gram of
an item is aligned with the whole item (Smith-Waterman over words), so copies
with changed, added or missing words are found as well, however many documents
hold the same ones. Only passages with too few of the item's words to reach
the threshold are left out of the alignment.

What every task gets beforehand is a bit table of fixed size that only lets
documents without any item n-gram pass quickly; the joins decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import blocks, gram_hashes, without
from feedloom.session import saved
from feedloom.sources.tables import read_table

GRAM = 3
FILTER_BITS = 2**22
MATCH, MISMATCH, GAP = 2, 1, 1
THRESHOLD = 0.5

# Words are runs of letters and digits, compared in lower case.
_NO_WORD = np.ones(256, bool)
_NO_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _grams(wanted: np.ndarray | None):
    """(id, gram) for each different n-gram of a text; with ``wanted``, only
    those whose bit is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for block in blocks(batch.column(1), _NO_WORD):
                found = gram_hashes(block.hashes(lower=True), GRAM)
                rows = np.searchsorted(block.bounds, np.arange(len(found)), "right") - 1
                good = np.arange(len(found)) + GRAM <= block.bounds[rows + 1]
                if wanted is not None:
                    good &= wanted[(found % np.uint64(FILTER_BITS)).astype(np.int64)]
                rows, found = rows[good], found[good]
                order = np.lexsort((found, rows))
                rows, found = rows[order], found[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
                ids.append(rows[new] + block.first)
                grams.append(found[new])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(grams).view(np.int64))], names=["id", "gram"]
            )

    return run


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(best local alignment score, text position after its end)."""
    slope = GAP * np.arange(len(text) + 1, dtype=np.int64)
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        ahead = np.maximum(row - GAP, 0)
        np.maximum(ahead[1:], row[:-1] + np.where(text == word, MATCH, -MISMATCH), out=ahead[1:])
        row = np.maximum.accumulate(ahead + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def passages(item: np.ndarray, text: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """(start, end) of the parts of a text that hold every alignment with a
    score of ``threshold`` or more.

    Such an alignment matches that share of the item's words at least, and
    what it can lose to other words bounds its length.
    """
    least = int(np.ceil(threshold * len(item) - 1e-9))
    length = len(item) + int(MATCH * len(item) * max(1 - threshold, 0) / min(MISMATCH, GAP)) + 1
    length = min(length, len(text))
    words, times = np.unique(item, return_counts=True)
    word = np.minimum(np.searchsorted(words, text), len(words) - 1)
    at = np.flatnonzero(words[word] == text)
    at = at[np.argsort(word[at], kind="stable")]
    word = word[at]
    # A word counts as often as the item has it: not in stretches that also
    # hold so many earlier ones.
    earlier = np.arange(len(at)) - times[word]
    before = np.where((earlier >= 0) & (word[np.maximum(earlier, 0)] == word), at[np.maximum(earlier, 0)], -1)
    begin = np.maximum(np.maximum(before, at - length) + 1, 0)
    held = np.cumsum(np.bincount(begin, minlength=len(text) + 1) - np.bincount(at + 1, minlength=len(text) + 1))
    starts = np.flatnonzero(held[: len(text) - length + 1] >= least)
    if not len(starts):
        return []
    apart = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, apart + 1)].tolist(), (starts[np.append(apart, len(starts) - 1)] + length).tolist()))


def _aligned(threshold: float):
    """The best alignment of each row's text and item, if it scores
    ``threshold`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {}
            for name in ("text", "item_text"):
                words[name] = [h[a:z] for b in blocks(batch.column(name), _NO_WORD) for h in (b.hashes(lower=True),) for a, z in zip(b.bounds[:-1], b.bounds[1:])]
            rows, scores, starts, ends = [], [], [], []
            for row, (text, item) in enumerate(zip(words["text"], words["item_text"])):
                found = [(*align(item, text[a:z]), a) for a, z in passages(item, text, threshold)]
                best, end, first = max(found, key=lambda f: f[0], default=(0, 0, 0))
                score = best / (MATCH * max(len(item), 1))
                if not found or score < threshold:
                    continue
                # The alignment read backwards from its end gives its start.
                back = align(item[::-1], text[first : first + end][::-1])[1]
                rows.append(row)
                scores.append(score)
                starts.append(first + end - back)
                ends.append(first + end)
            ids = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ("doc_id", "item_id")]
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                names=["doc_id", "item_id", "score", "start_word", "end_word"],
            )

    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not.

    Needs ``doc_id``, ``text`` and ``item_id``, ``text``; other columns are
    not read. Returns ``doc_id``, ``item_id``, ``score`` (alignment score as
    a share of the item's own, ``threshold`` or more) and ``start_word``,
    ``end_word`` of the passage. Null ids and texts match nothing, nor do
    items of fewer than three words, which ordinary text holds by chance.
    Repeated rows give one result row.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("item_text")).where(
        "item_id is not null and item_text is not null"
    )
    item_grams = saved(items.mapInArrow(_grams(None), "item_id bigint, gram bigint"), "item-grams")
    bits = item_grams.select(F.expr(f"cast(gram & {FILTER_BITS - 1} as int)").alias("bit")).distinct().toArrow()["bit"].to_numpy()
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[bits] = True
    hits = saved(documents.mapInArrow(_grams(wanted), "doc_id bigint, gram bigint"), "item-gram-hits")

    # Every n-gram counts, however common: edited copies that many documents
    # share make their own n-grams the common ones.
    pairs = hits.join(item_grams, "gram").select("doc_id", "item_id").distinct()
    return (
        documents.join(pairs.join(items, "item_id"), "doc_id")
        .select("doc_id", "text", "item_id", "item_text")
        .mapInArrow(_aligned(threshold), "doc_id bigint, item_id bigint, score double, start_word bigint, end_word bigint")
        .dropDuplicates(["doc_id", "item_id"])
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that hold a copy of a benchmark item."""
    return without(documents, find_contamination(documents, benchmark, threshold).select("doc_id").distinct())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the documents table that holds a benchmark item."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
