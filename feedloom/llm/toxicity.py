"""Toxicity of texts whose writers hide words from filters.

A noisy channel turns words into what is seen: letters become look-alike
digits and signs, are spaced out or are repeated. Every word that may have
gone through it is a lattice of letters; a Viterbi search picks the path
that a character language model of the whole corpus finds most likely. The
restored text is then scored by words and word beginnings that labelled
toxic documents use and others do not.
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
from feedloom.llm.words import Block, blocks, byte_blocks
from feedloom.sources.tables import read_table

# What each sign may stand for besides itself.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SPACERS = b".-_*"
# Costs, in nats, of taking a disguising sign or spacer at face value.
SIGN_COST, SPACER_COST = 2.0, 3.0
# Cost, in nats, of taking a letter seen twice for one.
DOUBLE_COST = 3.0
CACHE_WORDS = 200_000

# Character classes of the language model: 0 no letter, 1-26 a-z, 27 any
# byte of a letter beyond ASCII.
KINDS = 28
_KIND = np.zeros(256, np.int32)
_KIND[97:123] = _KIND[65:91] = np.arange(1, 27)
_KIND[128:] = 27
_LETTER = _KIND > 0
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LOOKS_LIKE]] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[[ord(c) for c in "!|+"]] = True
_SPACER = np.zeros(256, bool)
_SPACER[list(SPACERS)] = True

PREFIXES = (None, 4, 5, 6)
BUCKETS = 2**18
# A word counts this often per document when weights are fitted.
MOST = 5
# Shares of toxic words that a toxic document may have.
SHARES = (0.3, 0.03, 0.003)
THRESHOLD = 0.5


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(KINDS**3, np.int64)
    for batch in batches:
        for _, data, _ in byte_blocks(batch.column(0)):
            kind = np.append(_KIND[data], [0, 0])
            counts += np.bincount((kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:], minlength=KINDS**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], names=["gram", "n"])


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each character class after the two before it, over
    the texts of all documents. What reaches the driver is bounded by the
    number of classes, not by the corpus."""
    rows = documents.select("text").mapInArrow(_trigrams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(KINDS**3)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    counts = counts.reshape(KINDS, KINDS, KINDS)
    pairs = counts.sum(0) + 0.1
    pairs /= pairs.sum(1, keepdims=True)
    return np.log((counts + 4 * pairs) / (counts.sum(2, keepdims=True) + 4))


class Restorer:
    """Most likely words behind disguised ones."""

    def __init__(self, model: np.ndarray):
        self.table, self.model = model, model.tolist()
        self.known: dict[bytes, bytes] = {}

    def word(self, seen: bytes) -> bytes:
        """The likeliest letters behind one word or spaced-out run."""
        if seen not in self.known:
            if len(self.known) >= CACHE_WORDS:
                self.known.clear()
            self.known[seen] = self._search(seen)
        return self.known[seen]

    def _search(self, seen: bytes) -> bytes:
        # State: the classes of the last two letters and the last letter
        # itself; value: score and output so far.
        paths = {(0, 0, 0): (0.0, b"")}
        seen = seen.lower()
        for place, byte in enumerate(seen):
            letters = LOOKS_LIKE.get(chr(byte), "")
            inner = 0 < place < len(seen) - 1 and (byte == 32 or byte in SPACERS)
            options = [(byte, SIGN_COST if letters else SPACER_COST if inner else 0.0), *((ord(c), 0.0) for c in letters)]
            # A letter seen three times or more in a row may stand for one.
            repeated = any(seen[i : i + 3] == bytes([byte] * 3) for i in range(max(0, place - 2), place + 1))
            # So may one seen twice, if that makes a much likelier word.
            doubled = not repeated and 97 <= byte <= 122 and place > 0 and seen[place - 1] == byte
            ahead: dict[tuple[int, int, int], tuple[float, bytes]] = {}
            for (a, b, last), (score, out) in paths.items():
                steps = [((b, kind, char), score + self.model[a][b][kind] - cost, out + bytes([char])) for char, cost in options for kind in (int(_KIND[char]),)]
                if inner:
                    steps.append(((a, b, last), score, out))
                if repeated and _LETTER[last] and any(char == last for char, _ in options):
                    steps.append(((a, b, last), score, out))
                if doubled:
                    steps.append(((a, b, last), score - DOUBLE_COST, out))
                for state, value, text in steps:
                    if state not in ahead or value > ahead[state][0]:
                        ahead[state] = value, text
            paths = ahead
        return max((score + self.model[a][b][0], out) for (a, b, _), (score, out) in paths.items())[1]

    def texts(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The column's texts with disguised words restored, block by block.
        Words that the channel cannot have changed have one path only and
        stay as they are."""
        for block in blocks(texts):
            spans = disguised(block, self.table)
            data, parts, at = block.data.tobytes(), [], 0
            grown = np.zeros(len(spans) + 1, np.int64)
            for i, (a, z) in enumerate(spans):
                found = self.word(data[a:z])
                parts += [data[at:a], found]
                at, grown[i + 1] = z, grown[i] + len(found) - (z - a)
            parts.append(data[at:])
            offsets = block.offsets + grown[np.searchsorted(spans[:, 0], block.offsets)]
            yield pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(b"".join(parts))])


def _unlikely_doubles(block: Block, model: np.ndarray) -> np.ndarray:
    """Whether each byte is a letter seen twice that the search would take for
    one. Only the letters beside it decide, so other words with double
    letters need no search."""
    kind = np.concatenate([[0], _KIND[block.data], [0, 0]])
    n = len(block.data)
    first, last = np.zeros(n + 2, bool), np.zeros(n + 2, bool)
    first[block.starts], last[block.ends - 1] = True, True
    at = np.flatnonzero((kind[1 : n + 1] == kind[2 : n + 2]) & (kind[1 : n + 1] > 0) & (kind[1 : n + 1] < 27) & ~last[:n])
    a, b, c = np.where(first[at], 0, kind[at]), kind[at + 1], np.where(last[at + 1], 0, kind[at + 3])
    found = np.zeros(n, bool)
    found[at] = model[a, b, b] + model[b, b, c] < model[a, b, c] - DOUBLE_COST
    return found


def disguised(block: Block, model: np.ndarray) -> np.ndarray:
    """(start, end) of words that hold a sign beside letters, spacers between
    single letters or signs, a letter three times in a row or an unlikely
    double letter, and of runs of three or more single letters or signs with
    a letter among them."""
    data = np.append(block.data, np.zeros(6, np.uint8))
    letter, sign = _LETTER[data], _SIGN[data]
    n = len(block.data)
    before = np.append(False, letter[: n - 1]) if n else np.zeros(0, bool)
    marks = sign[:n] & (letter[1 : n + 1] | (before & ~sign[1 : n + 1] & ~_CLOSING[data[:n]]))
    marks |= letter[:n] & (data[:n] == data[1 : n + 1]) & (data[:n] == data[2 : n + 2])
    marks |= _unlikely_doubles(block, model)
    seen = letter | sign
    spaced = ~before & seen[:n] & seen[2 : n + 2] & seen[4 : n + 4] & (letter[:n] | letter[2 : n + 2] | letter[4 : n + 4])
    spaced &= _SPACER[data[1 : n + 1]] & _SPACER[data[3 : n + 3]]
    total = np.append(0, np.cumsum(marks | spaced))
    hit = total[block.ends] > total[block.starts]
    alone = block.ends - block.starts == 1
    opens = np.zeros(len(hit) + 1, bool)
    opens[block.bounds] = True
    # A closing sign belongs to a run only if a letter or other sign follows.
    single = alone & seen[block.starts] & ~_CLOSING[data[block.starts]]
    single |= alone & _CLOSING[data[block.starts]] & np.append(single[1:], False) & ~opens[1:]
    # Neighbouring single letters and signs of one document form a run.
    joined = np.append(False, single[1:] & single[:-1])[: len(hit)] & ~opens[:-1]
    first = np.flatnonzero(~joined)
    length = np.diff(np.append(first, len(joined)))
    letters = np.append(0, np.cumsum(single & letter[block.starts]))
    run = (length >= 3) & (letters[first + length] > letters[first])
    lone = hit & ~np.repeat(run, length)
    spans = np.concatenate([
        np.stack([block.starts[lone], block.ends[lone]], 1), np.stack([block.starts[first[run]], block.ends[(first + length - 1)[run]]], 1)
    ])
    return spans[np.argsort(spans[:, 0])]


def _buckets(block: Block) -> np.ndarray:
    """Feature numbers of each word: the word and its beginnings."""
    hashes = block.prefix_hashes(list(PREFIXES), lower=True)
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int64) + k * BUCKETS for k, h in enumerate(hashes)])


def _evidence(block: Block, weights: np.ndarray) -> np.ndarray:
    """What the words of each document say: the three largest different word
    weights, and the log odds that a share of its words is toxic."""
    found = np.zeros((len(block.offsets) - 1, 3 + len(SHARES)))
    filled = np.flatnonzero(np.diff(block.bounds))
    if len(filled):
        value = weights[_buckets(block)].max(0).astype(np.float64)
        starts, count = block.bounds[:-1][filled], np.diff(block.bounds)[filled]
        for k, share in enumerate(SHARES, 3):
            odds = np.add.reduceat(np.log1p(share * np.expm1(value)), starts)
            found[filled, k] = np.sign(odds) * np.log1p(np.abs(odds))
        for k in range(3):
            most = np.maximum.reduceat(value, starts)
            found[filled, k] = np.maximum(most, 0)
            value[value == np.repeat(most, count)] = -np.inf
    return found


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(features, times seen, at most ``MOST``) of each document."""
    buckets = _buckets(block)
    for a, z in zip(block.bounds[:-1], block.bounds[1:]):
        seen, count = np.unique(buckets[:, a:z], return_counts=True)
        yield seen, np.minimum(count, MOST)


def _weights(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Cautious log ratio of each feature's rate in toxic and in other
    documents: the estimate less its error."""
    toxic, other = (np.zeros(BUCKETS * len(PREFIXES)) for _ in range(2))
    for (seen, count), label in zip(features, labels):
        (toxic if label else other)[seen] += count
    ratio = np.log((toxic + 0.5) / (toxic.sum() + 1)) - np.log((other + 0.5) / (other.sum() + 1))
    return ratio - np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(w)), gradient)
    return w


@dataclass
class ToxicityModel:
    """Character model, feature weights and the final logistic layer."""

    characters: np.ndarray
    weights: np.ndarray
    out: np.ndarray

    def scores(self, texts: pa.Array, restorer: Restorer) -> np.ndarray:
        """Probability of toxicity for each text of a column."""
        found = [_evidence(b, self.weights) for part in restorer.texts(texts) for b in blocks(part, ~_LETTER)]
        x = np.concatenate([*found, np.zeros((0, 3 + len(SHARES)))])
        return 1 / (1 + np.exp(-np.clip(x @ self.out[:-1] + self.out[-1], -30, 30)))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the corpus' characters and of a bounded labelled sample.

    Word weights from one half of the sample are judged on the other half to
    fit the last layer; the final weights use the whole sample.
    """
    characters = character_model(documents)
    texts, label = labelled_sample(documents, labels, "toxic")
    restored = [b for part in Restorer(characters).texts(texts) for b in blocks(part, ~_LETTER)]
    features = [f for b in restored for f in _features(b)]
    half = np.arange(len(label)) % 2 == 0
    evidence = np.zeros((len(label), 3 + len(SHARES)))
    for part in (half, ~half):
        weights = _weights([f for f, x in zip(features, part) if x], label[part])
        evidence[~part] = np.concatenate([*(_evidence(b, weights) for b in restored), evidence[:0]])[~part]
    return ToxicityModel(characters, _weights(features, label).astype(np.float32), _logistic(evidence, label))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, the probability that each whole text is
    toxic. A null text scores as an empty one. Needs the column ``text``; a
    column already named ``score`` is replaced."""
    documents = documents.drop("score")
    schema = StructType([*documents.schema.fields, StructField("score", DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value.characters)
        for batch in batches:
            yield batch.append_column("score", pa.array(shared.value.scores(batch.column("text"), restorer), pa.float64()))

    return documents.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document and the verdict at 0.5."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
