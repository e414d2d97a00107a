"""Sampled SentencePiece segmentations of whole texts, and their decoding.

Every text is a lattice of vocabulary pieces. Forward filtering sums the
weight of all ways to reach each byte; backward sampling then walks from the
end to the start and draws each piece with its share of that sum. The draws
are seeded by the row's key and the place in the text, so a row gets the same
segmentation in every run, partition and batch.

No piece continues past a word into the next space, so words are lattices of
their own: each different word of a block is filtered once and every
occurrence samples from it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from feedloom.llm.words import Block, Substrings, byte_blocks, mix
from feedloom.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Words are parted where no piece crosses. What stays longer than this is
# filtered one by one in log space.
SHORT = 64
# Bytes of text that a task works on at a time, and rows that it hands on.
PORTION = 250_000
ROWS = 500
# Log weight of a byte piece where no ordinary piece fits.
BYTE_WEIGHT = -12.0
# Weights grow by this factor per byte they cover. Every path covers the same
# bytes, so shares stay as they are and sums stay within floating range.
PER_BYTE = 30.0
SLOT = np.uint64(42)


@dataclass
class Vocabulary:
    """Pieces as the bytes they decode to, and the log weight of each."""

    pieces: list[bytes]
    weights: np.ndarray
    byte_ids: np.ndarray

    @staticmethod
    def read(path: str, sharpness: float = 1.0) -> Vocabulary:
        """From a SentencePiece model file with byte pieces.

        BPE models hold merge ranks, not probabilities; a piece of rank r
        gets the weight 1 / (r + 1), raised to ``sharpness``: high values
        favour frequent long pieces, 0 makes all segmentations alike.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces, weights, byte_ids = [], np.full(size, -np.inf), np.full(256, -1)
        for i in range(size):
            text, score = model.id_to_piece(i), model.get_score(i)
            if model.is_byte(i):
                value = int(text[3:5], 16)
                byte_ids[value] = i
                pieces.append(bytes([value]))
                continue
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
                continue
            pieces.append(text.replace(SPACE_MARK, " ").encode())
            rank = -score if -score < size else size
            weights[i] = -sharpness * math.log(rank + 1)
        if (byte_ids < 0).any():
            raise ValueError("the model has no piece for every byte, so not every text could be encoded")
        return Vocabulary(pieces, weights, byte_ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that a list of piece ids stands for."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in ids.tolist()])


class Sampler:
    """Segments blocks of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ordinary = np.flatnonzero(np.isfinite(vocabulary.weights))
        sizes = np.array([len(vocabulary.pieces[i]) for i in ordinary])
        ends = np.cumsum(sizes)
        hashes = Substrings(np.frombuffer(b"".join(vocabulary.pieces[i] for i in ordinary), np.uint8)).hashes(ends - sizes, ends)
        self.longest = int(sizes.max())
        # Pieces by the upper bits of their hash; the few that share a slot
        # with another one are searched apart.
        slots = (hashes >> SLOT).astype(np.int64)
        self.slots = np.full(2**22, -1, np.int32)
        self.slots[slots] = np.arange(len(slots))
        crowded = np.flatnonzero(np.bincount(slots)[slots] > 1)
        self.slots[slots[crowded]] = -2
        self.hashes, self.ids = hashes, ordinary.astype(np.int32)
        self.crowded = crowded[np.argsort(hashes[crowded])]
        alone = np.zeros(256, bool)
        alone[[vocabulary.pieces[i][0] for i, n in zip(ordinary, sizes) if n == 1]] = True
        self.fallback = np.where(alone, -1, vocabulary.byte_ids).astype(np.int32)
        # One entry more than pieces: id -1 means no piece, weight 0.
        self.log_weights = np.append(np.where(np.isfinite(vocabulary.weights), vocabulary.weights, BYTE_WEIGHT), -np.inf)
        self.sizes = np.append([len(p) for p in vocabulary.pieces], 0)
        self.shares = np.exp(self.log_weights + self.sizes * math.log(PER_BYTE))

    def _pieces(self, data: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, places, ids) of all pieces that start at a place and have
        at most ``left[place]`` bytes."""
        place, substrings = np.arange(len(data)), Substrings(data)
        for size in range(1, min(self.longest, int(left.max(initial=1))) + 1):
            place = place[left[place] >= size]
            hashes = substrings.hashes(place, place + size)
            at = self.slots[(hashes >> SLOT).view(np.int64)]
            maybe = np.flatnonzero(at != -1)
            at, hashes = at[maybe], hashes[maybe]
            apart = np.flatnonzero(at == -2)
            if len(apart):
                near = np.searchsorted(self.hashes[self.crowded], hashes[apart])
                at[apart] = self.crowded[np.minimum(near, len(self.crowded) - 1)]
            same = self.hashes[at] == hashes
            yield size, place[maybe[same]], self.ids[at[same]]

    def lattice(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``[size - 1, place]``: the piece of that size that starts at that
        place and does not reach past the place's word, or -1."""
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
        found = np.full((min(self.longest, int(left.max(initial=1))), len(data)), -1, np.int32)
        for size, place, ids in self._pieces(data, left):
            found[size - 1, place] = ids
        found[0] = np.where(found[0] < 0, self.fallback[data], found[0])
        return found

    def _parted(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``starts`` with the places of long words that no piece crosses.

        Every segmentation has a boundary there, so the parts can be sampled
        apart without changing any share. Text without spaces falls into
        short parts this way."""
        found = [starts]
        for word in np.flatnonzero(ends - starts > SHORT):
            text = data[starts[word] : ends[word]]
            crossed = np.zeros(len(text) + 1, np.int64)
            for size, place, _ in self._pieces(text, np.arange(len(text), 0, -1)):
                crossed[place + 1] += 1
                crossed[place + size] -= 1
            found.append(starts[word] + np.flatnonzero(np.cumsum(crossed[:-1]) == 0))
        return np.unique(np.concatenate(found)) if len(found) > 1 else starts

    def encode(self, texts: pa.Array, seeds: np.ndarray) -> Iterator[pa.Array]:
        """Lists of piece ids for the texts of a column, block by block."""
        for first, data, offsets in byte_blocks(texts, PORTION):
            # A word starts with its leading spaces.
            space = data == 32
            start = np.zeros(len(data), bool)
            start[1:] = space[1:] & ~space[:-1]
            start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
            starts = np.flatnonzero(start)
            starts = self._parted(data, starts, np.append(starts[1:], len(data))[: len(starts)])
            stops = np.append(starts[1:], len(data))[: len(starts)]
            bounds = np.searchsorted(starts, offsets)
            count = np.diff(bounds)
            place = np.arange(len(starts)) - np.repeat(bounds[:-1], count)
            draws = mix(np.repeat(seeds[first : first + len(count)], count) + mix(place.astype(np.uint64)))
            ids, ends, done = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
            edges = np.unique(np.searchsorted(starts, np.arange(0, len(data) + PORTION, PORTION)))
            for a, z in zip(edges[:-1], edges[1:]):
                part = Block(first, data[starts[a] : stops[z - 1]], offsets, starts[a:z] - starts[a], stops[a:z] - starts[a], bounds)
                found, end = self._sample(part, draws[a:z])
                ids.append(found)
                ends.append(end + done)
                done += len(found)
            ids, ends = np.concatenate(ids), np.concatenate(ends)
            yield pa.ListArray.from_arrays(pa.array(np.append(0, ends)[bounds], pa.int32()), pa.array(ids, pa.int32()))

    def _sample(self, block: Block, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, end of each word's ids)."""
        if not len(block.starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        _, example, word = np.unique(block.hashes(), return_index=True, return_inverse=True)
        size = (block.ends - block.starts)[example]
        order = np.argsort(-size, kind="stable")
        example, size = example[order], size[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        word = rank[word]
        end = np.cumsum(size)
        begin = end - size
        data = block.data[np.arange(end[-1]) + np.repeat(block.starts[example] - begin, size)]
        lattice = self.lattice(data, end)

        long = int(np.searchsorted(-size, -SHORT))  # words before this one are longer
        sums = np.zeros((int(size[long]) + 1 if long < len(size) else 1, len(size)))
        sums[0] = 1
        for p in range(1, len(sums)):
            k = int(np.searchsorted(-size, -p, "right"))
            for n in range(1, min(p, len(lattice)) + 1):
                sums[p, long:k] += sums[p - n, long:k] * self.shares[lattice[n - 1, begin[long:k] + p - n]]

        who, ids, count = [], [], np.zeros(len(word), np.int64)
        active = np.flatnonzero(word >= long)
        at = size[word[active]]
        step = 0
        while len(active):
            w = word[active]
            rest = (mix(draws[active] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53 * sums[at, w]
            chosen = np.full(len(active), -1, np.int32)
            open_ = np.arange(len(active))
            for n in range(1, len(lattice) + 1):
                open_ = open_[at[open_] >= n]
                if not len(open_):
                    break
                piece = lattice[n - 1, begin[w[open_]] + at[open_] - n]
                share = sums[at[open_] - n, w[open_]] * self.shares[piece]
                chosen[open_] = np.where(share > 0, piece, chosen[open_])
                rest[open_] -= share
                open_ = open_[(rest[open_] >= 0)]
            who.append(active)
            ids.append(chosen)
            count[active] += 1
            at = at - self.sizes[chosen]
            active, at, step = active[at > 0], at[at > 0], step + 1

        longer = {}
        sums_of: dict[int, list[float]] = {}
        for i in np.flatnonzero(word < long):
            w = int(word[i])
            pieces = lattice[:, begin[w] : end[w]]
            if w not in sums_of:
                sums_of[w] = self._filter(pieces)
            longer[i] = self._walk(pieces, sums_of[w], int(draws[i]))
            count[i] = len(longer[i])

        ends = np.cumsum(count)
        out = np.empty(ends[-1], np.int32)
        for step, (rows, found) in enumerate(zip(who, ids)):
            out[ends[rows] - 1 - step] = found
        for i, found in longer.items():
            out[ends[i] - len(found) : ends[i]] = found
        return out, ends

    def _arcs(self, pieces: np.ndarray, sums: list[float], p: int) -> tuple[list[int], list[float]]:
        n = np.arange(1, min(p, len(pieces)) + 1)
        column = pieces[n - 1, p - n]
        good = np.flatnonzero(column >= 0)
        return column[good].tolist(), [sums[p - 1 - k] + self.log_weights[column[k]] for k in good.tolist()]

    def _filter(self, pieces: np.ndarray) -> list[float]:
        sums = [0.0]
        for p in range(1, pieces.shape[1] + 1):
            values = self._arcs(pieces, sums, p)[1]
            most = max(values)
            sums.append(most + math.log(sum(math.exp(v - most) for v in values)))
        return sums

    def _walk(self, pieces: np.ndarray, sums: list[float], seed: int) -> list[int]:
        draws = np.random.Generator(np.random.PCG64(seed))
        p, found = pieces.shape[1], []
        while p:
            ids, values = self._arcs(pieces, sums, p)
            rest, chosen = draws.random(), ids[-1]
            for piece, value in zip(ids, values):
                rest -= math.exp(value - sums[p])
                if rest < 0:
                    chosen = piece
                    break
            found.append(chosen)
            p -= int(self.sizes[chosen])
        return found[::-1]


def _with_column(df: DataFrame, name: str, kind, make) -> DataFrame:
    """``df`` with a column that ``make()``, called once per task, gives a
    function from batch to array for; a column of that name is replaced."""
    df = df.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = make()
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                yield part.append_column(name, column(part))

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(name, kind)]))


def encode(documents: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """``documents`` with ``pieces``: one sampled segmentation of each text.

    Needs ``doc_id`` and ``text``. The same doc_id, text and ``seed`` always
    give the same pieces. A null text has null pieces, an empty one none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        sampler = Sampler(shared.value)

        def column(batch: pa.RecordBatch) -> pa.Array:
            keys = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            found = [*sampler.encode(batch.column("text"), mix(keys.view(np.uint64) + np.uint64(seed)))]
            lists = pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))
            missing = batch.column("text").is_null()
            return pc.if_else(missing, pa.scalar(None, lists.type), lists) if batch.column("text").null_count else lists

        return column

    return _with_column(documents, "pieces", ArrayType(IntegerType()), make)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: exactly the text that ``pieces`` came
    from; null where pieces are null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        def column(batch: pa.RecordBatch) -> pa.Array:
            lists = batch.column("pieces")
            ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy(zero_copy_only=False)
            texts = [shared.value.decode(ids[a:z]) for a, z in zip(ends[:-1], ends[1:])]
            return pa.array(texts, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False)).cast(pa.string())

        return column

    return _with_column(encoded, "decoded", StringType(), make)


def vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a model file; by default of ``MODEL_FILE`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary.read(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document and whether it decodes to
    exactly the document's text."""
    known = vocabulary()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(documents, known), known).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("text").eqNullSafe(F.col("decoded")).alias("lossless")
    )
