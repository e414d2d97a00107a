"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A classifier is fitted on at most this many documents, none of them longer
# than this many bytes; both bound what reaches the driver.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_BYTES = 65_536


def held_out(doc_id: Column) -> Column:
    """Rows kept apart from fitting: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str) -> tuple[pa.Array, np.ndarray]:
    """(texts, 0/1 labels) of labelled documents that are not held out, in
    an order that depends on the ids alone."""
    chosen = (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("double").alias("label"))
        .where(~held_out(F.col("doc_id")) & F.col("label").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_DOCUMENTS)
    )
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where(
        F.col("text").isNotNull() & (F.octet_length("text") <= SAMPLE_BYTES)
    )
    table = texts.join(F.broadcast(chosen), "doc_id").toArrow()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    table = table.take(np.random.Generator(np.random.PCG64(5)).permutation(order))
    return table["text"].combine_chunks(), table["label"].to_numpy()
