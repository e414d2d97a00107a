"""Document quality by a byte-level convolutional network in numpy.

Every byte has a learned vector, joined by a mark for bytes of a word that
repeats the word before it. Learned filters slide over chunks of 32 bytes
that overlap by half and cover the whole text; each filter keeps its largest
response, and a logistic layer turns these into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedloom.llm.labelled import held_out, labelled_sample
from feedloom.llm.words import blocks
from feedloom.sources.tables import read_table

HALF = 16
WIDTH = 8
FILTERS = 16
EPOCHS = 10
BATCH = 64
THRESHOLD = 0.3


@dataclass
class Laid:
    """Texts cut into units of half a chunk; text i has the units
    ``units[i]:units[i + 1]`` and its last unit starts no chunk."""

    data: np.ndarray
    repeats: np.ndarray
    units: np.ndarray


def lay_out(texts: pa.Array) -> Iterator[Laid]:
    """Whole texts of a column, zero-padded to full units, block by block."""
    for block in blocks(texts):
        hashes = block.hashes()
        same = np.zeros(len(hashes), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        same[block.bounds[:-1][block.bounds[:-1] < len(same)]] = False
        change = np.zeros(len(block.data) + 1, np.int8)
        change[block.starts[same]] += 1
        change[block.ends[same]] -= 1
        marked = np.cumsum(change[:-1], dtype=np.int8)
        size = np.diff(block.offsets)
        count = np.maximum(-(-size // HALF), 2)
        units = np.append(0, np.cumsum(count))
        data, repeats = np.zeros(units[-1] * HALF, np.uint8), np.zeros(units[-1] * HALF, np.int8)
        place = np.arange(len(block.data)) + np.repeat(units[:-1] * HALF - block.offsets[:-1], size)
        data[place], repeats[place] = block.data, marked
        yield Laid(data, repeats, units)


@dataclass
class Network:
    """Weights: byte vectors, filters over two units, logistic layer."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    @staticmethod
    def new(prior: float) -> Network:
        draw = np.random.Generator(np.random.PCG64(1))
        vectors = draw.normal(0, 0.5, (256, WIDTH)).astype(np.float32)
        vectors[0] = 0
        filters = draw.normal(0, 0.08, (2, HALF * (WIDTH + 1), FILTERS)).astype(np.float32)
        out = np.append(draw.normal(0, 0.3, FILTERS), np.log(prior / (1 - prior))).astype(np.float32)
        return Network(vectors, filters, np.zeros(FILTERS, np.float32), out)

    def responses(self, laid: Laid) -> tuple[np.ndarray, np.ndarray]:
        """(unit inputs, response of each filter to the chunk at each unit)."""
        inputs = np.empty((len(laid.data), WIDTH + 1), np.float32)
        inputs[:, :WIDTH] = self.vectors[laid.data]
        inputs[:, WIDTH] = laid.repeats
        inputs = inputs.reshape(-1, HALF * (WIDTH + 1))
        values = inputs @ self.filters[0]
        values[:-1] += (inputs @ self.filters[1])[1:]
        values[laid.units[1:] - 1] = -np.inf
        return inputs, values

    def scores(self, laid: Laid) -> np.ndarray:
        """The probability of label 1 for each text."""
        peak = np.maximum.reduceat(self.responses(laid)[1], laid.units[:-1])
        return self._probability(np.maximum(peak + self.bias, 0))

    def _probability(self, hidden: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(hidden @ self.out[:-1] + self.out[-1], -30, 30).astype(np.float64)))

    def gradient(self, laid: Laid, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss; it flows through each filter's best chunk."""
        inputs, values = self.responses(laid)
        best = np.stack([a + values[a:z].argmax(0) for a, z in zip(laid.units[:-1], laid.units[1:])])
        peak = np.take_along_axis(values, best, 0)
        hidden = np.maximum(peak + self.bias, 0)
        error = ((self._probability(hidden) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.out[:-1] * (hidden > 0)
        data = laid.data.reshape(-1, HALF)
        vectors, filters = np.zeros_like(self.vectors), np.empty_like(self.filters)
        for k in (0, 1):
            filters[k] = np.einsum("bfi,bf->if", inputs[best + k], back)
            weights = self.filters[k].reshape(HALF, WIDTH + 1, FILTERS)[:, :WIDTH]
            flow = np.einsum("bf,pwf->wbfp", back, weights).reshape(WIDTH, -1)
            seen = data[best + k].ravel()
            for w in range(WIDTH):
                vectors[:, w] += np.bincount(seen, flow[w], 256)
        vectors[0] = 0
        return [vectors, filters, back.sum(0), np.append(error @ hidden, error.sum())]


def fit(texts: pa.Array, labels: np.ndarray) -> Network:
    """A network fitted with Adam on a sample that fits in memory. With one
    class only (or no rows) it returns that class's smoothed share."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    network = Network.new(prior)
    if len(np.unique(labels)) < 2:
        network.out[:-1] = 0
        return network
    laid = [next(lay_out(texts.slice(i, 1))) for i in range(len(texts))]
    weights = [network.vectors, network.filters, network.bias, network.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, step = np.random.Generator(np.random.PCG64(2)), 0
    steps = EPOCHS * -(-len(laid) // BATCH)
    for _ in range(EPOCHS):
        order = draw.permutation(len(laid))
        for a in range(0, len(order), BATCH):
            rows = order[a : a + BATCH]
            part = [laid[i] for i in rows]
            joined = Laid(
                np.concatenate([x.data for x in part]), np.concatenate([x.repeats for x in part]), np.append(0, np.cumsum([x.units[-1] for x in part]))
            )
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for w, m, s, g in zip(weights, mean, square, network.gradient(joined, labels[rows])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return network


def fit_quality(documents: DataFrame, labels: DataFrame) -> Network:
    """A network fitted on a bounded sample of labelled documents."""
    return fit(*labelled_sample(documents, labels, "quality"))


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """``documents`` with ``score``, the probability of good quality of each
    whole text. A null text scores as an empty one. Needs the column
    ``text``; a column already named ``score`` is replaced."""
    documents = documents.drop("score")
    schema = StructType([*documents.schema.fields, StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.scores(laid) for laid in lay_out(batch.column("text"))]
            yield batch.append_column("score", pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64()))

    return documents.mapInArrow(run, schema)


def drop_low_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score below ``threshold``."""
    names = documents.columns
    network = fit_quality(documents, labels)
    scored = score_quality(documents.select(F.struct("*").alias("row"), "text"), network)
    return scored.where(F.col("score") >= threshold).select(*[F.col("row")[c].alias(c) for c in names])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and the verdict at 0.3."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    network = fit_quality(documents, read_table(spark, folder, "labels"))
    return score_quality(documents, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
