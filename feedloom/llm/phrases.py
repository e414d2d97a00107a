"""The strongest phrases of two and three words of each language.

A phrase is as strong as its weakest cut: its count squared, over the counts
of the part before and the part after the cut, in millionths.

1. One pass counts words, another the pairs of words that are frequent enough
   themselves. Frequent pairs are the frontier from which longer phrases grow.
2. A phrase occurs no more often than the pair it starts with. The count of
   that pair over the count of its first word therefore bounds the pair's own
   score and that of every phrase that starts with it.
3. The frontier is expanded from the highest bound down: another pass counts
   the three-word phrases around the chosen pairs. They also decide which
   pairs are only parts of a longer phrase.
4. The last place asked for, among phrases settled so far, says how far down
   the frontier still matters. When no pair beyond has such a bound, the list
   is complete, ties included.

Words are counted exactly, by dictionary codes inside tasks and by their text
between tasks. Tasks get a bit table of fixed size for the words or pairs that
matter; it only saves them the phrases around others, the joins decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.words import Block, Substrings, blocks, mix, text_buffers
from feedloom.session import saved
from feedloom.sources.tables import read_table

TOP = 2000
LEAST = 10
# A pair goes if a longer phrase around it has this percentage of its count.
ABSORBED = 50
UNKNOWN = "und"
# The first expansion takes so many times the pairs asked for.
AHEAD = 4
# Words that a task counts at a time.
PORTION = 200_000
FILTER_BITS = 2**22
_SALTS = 64

# No phrase goes past these bytes; blanks and tabs also end a word.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _ENDS.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_COUNTS = "lang string, phrase string, n bigint"


def _word_array(block: Block) -> pa.Array:
    """The words of a block with A-Z lower-cased."""
    offsets = np.append(0, np.cumsum(block.ends - block.starts)).astype(np.int64)
    data = _LOWER[block.data[~_APART[block.data]]]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block.starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _continued(block: Block) -> np.ndarray:
    """Whether a phrase can go on from each word to the next one."""
    ended = np.cumsum(_ENDS[block.data])[block.starts]
    after = np.zeros(len(ended), bool)
    after[:-1] = ended[1:] == ended[:-1]
    last = block.bounds[1:] - 1
    after[last[last >= 0]] = False
    return after


class _Portion:
    """Words of many texts, as codes of (language, word)."""

    def __init__(self, words: list[pa.Array], langs: list[np.ndarray], after: list[np.ndarray], names: list[str]):
        encoded = pa.chunked_array(words).combine_chunks().dictionary_encode()
        vocabulary = encoded.dictionary
        both = np.concatenate(langs) * len(vocabulary) + encoded.indices.to_numpy()
        found, self.codes, self.counts = np.unique(both, return_inverse=True, return_counts=True)
        self.after = np.concatenate(after)
        self.words = vocabulary.take(pa.array(found % max(len(vocabulary), 1)))
        self.langs, self.names = found // max(len(vocabulary), 1), pa.array(names, pa.string())

    def phrases(self, before: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that end at each ``place``, after a part with the code
        ``before``: (code of the part, last word, code of each, count)."""
        found, codes, counts = np.unique(before * len(self.words) + self.codes[place], return_inverse=True, return_counts=True)
        return found // len(self.words), found % len(self.words), codes, counts

    def joined(self, parts: pa.Array, last: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(parts, self.words.take(pa.array(last)), pa.scalar(b" ", pa.large_binary()))

    def batch(self, langs: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        names = self.names.take(pa.array(langs))
        return pa.RecordBatch.from_arrays([names, phrases.cast(pa.large_string()).cast(pa.string()), pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[_Portion]:
    names: dict[str, int] = {}
    words, langs, after, held = [], [], [], 0
    for batch in batches:
        lang = batch.column("lang").fill_null(UNKNOWN).dictionary_encode()
        number = np.array([names.setdefault(name, len(names)) for name in lang.dictionary.to_pylist()], np.int64)
        lang = number[lang.indices.to_numpy()] if len(batch) else np.zeros(0, np.int64)
        for block in blocks(batch.column("text"), _APART):
            count = np.diff(block.bounds)
            words.append(_word_array(block))
            langs.append(np.repeat(lang[block.first : block.first + len(count)], count))
            after.append(_continued(block))
            held += len(block.starts)
            if held >= PORTION:
                yield _Portion(words, langs, after, list(names))
                words, langs, after, held = [], [], [], 0
    if held:
        yield _Portion(words, langs, after, list(names))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words; the empty phrase counts all of them."""
    for p in _portions(batches):
        total = np.bincount(p.langs, p.counts).astype(np.int64)
        yield p.batch(np.arange(len(total)), pa.array([b""] * len(total), pa.large_binary()), total)
        yield p.batch(p.langs, p.words, p.counts)


def _bits(phrases: pa.Array) -> np.ndarray:
    """A bit of the filter for each phrase."""
    data, offsets = text_buffers(phrases)
    offsets = offsets - offsets[0]
    return (mix(Substrings(data[: offsets[-1]]).hashes(offsets[:-1], offsets[1:])) % np.uint64(FILTER_BITS)).astype(np.int64)


def _chosen(phrases: DataFrame) -> np.ndarray:
    """The filter for a table of phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_bits(batch.column(0))))], names=["bit"])

    chosen = np.zeros(FILTER_BITS, bool)
    chosen[phrases.select("phrase").mapInArrow(run, "bit bigint").distinct().toArrow()["bit"].to_numpy()] = True
    return chosen


def _pairs(frequent: np.ndarray):
    """Counts of pairs of words whose bits are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in _portions(batches):
            wanted = frequent[_bits(p.words)][p.codes]
            start = np.flatnonzero(p.after[:-1] & wanted[:-1] & wanted[1:])
            first, second, _, counts = p.phrases(p.codes[start], start + 1)
            yield p.batch(p.langs[first], p.joined(p.words.take(pa.array(first)), second), counts)

    return run


def _triples(chosen: np.ndarray):
    """Counts of three-word phrases that start or end with a pair whose bit
    is set. Whether a phrase passes depends on its words alone, so those that
    do are counted completely."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in _portions(batches):
            start = np.flatnonzero(p.after)
            first, second, codes, _ = p.phrases(p.codes[start], start + 1)
            if not len(first):
                continue
            pairs = p.joined(p.words.take(pa.array(first)), second)
            wanted = chosen[_bits(pairs)]
            # Pair i goes on with pair i + 1 if that starts one word later.
            on = np.flatnonzero(np.diff(start) == 1)
            on = on[wanted[codes[on]] | wanted[codes[on + 1]]]
            part, last, _, counts = p.phrases(codes[on], start[on] + 2)
            yield p.batch(p.langs[last], p.joined(pairs.take(pa.array(part)), last), counts)

    return run


def _total(counts: DataFrame) -> DataFrame:
    """Phrases that occur often enough, with their sums. Portions are summed
    up already and share few rare phrases, so they are dealt out as they are
    rather than gathered in memory first."""
    return counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= F.lit(LEAST)) | (F.col("phrase") == ""))


def _millionths(a: Column, l: Column, r: Column) -> Column:
    """floor(1,000,000 a a / (l r)), exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(19,0)")
    over = (F.lit(1_000_000).cast("decimal(7,0)") * wide(a)).cast("decimal(26,0)") * wide(a)
    return F.call_function("div", over.cast("decimal(38,0)"), (wide(l) * wide(r)).cast("decimal(38,0)"))


def _value_at(rows: DataFrame, value: str, place: Column | int) -> DataFrame:
    """Per language the value in that place from the top; 0 if there are
    fewer rows. Values are whole millionths, so their counts are few."""
    counts = rows.groupBy("lang", value).agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc(value)))
    return counts.withColumn("reached", reached).groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= place, F.col(value))), F.lit(0)).alias("floor"))


def _counted(phrases: DataFrame, counts: DataFrame, **parts: Column) -> DataFrame:
    """``phrases`` with the count of each named part."""
    for name, part in parts.items():
        known = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(name))
        phrases = phrases.withColumn("_part", part).join(known, ["lang", "_part"]).drop("_part")
    return phrases


def _settled(documents: DataFrame, counts: DataFrame, pairs: DataFrame, floor: DataFrame, absorbed: int) -> DataFrame:
    """Candidates around the pairs whose bound reaches ``floor``."""
    frontier = pairs.join(floor, "lang").where("bound >= floor").drop("floor", "bound")
    triples = saved(_total(documents.mapInArrow(_triples(_chosen(frontier)), _COUNTS)), "triples")

    word = lambda i: F.get(F.split("phrase", " "), F.lit(i))
    start, end = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
    longest = triples.select("lang", F.explode(F.array(start, end)).alias("phrase"), F.col("n").alias("around")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = frontier.join(longest, ["lang", "phrase"], "left").where(~F.coalesce(100 * F.col("around") >= absorbed * F.col("a"), F.lit(False))).drop("around")

    cuts = _counted(triples.withColumnRenamed("n", "a"), counts, l1=word(0), r1=end, l2=start, r2=word(2))
    cut = lambda k: F.struct(_millionths(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
    cuts = cuts.withColumn("cut", F.least(cut(1), cut(2)))
    return kept.unionByName(cuts.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def strongest_phrases(documents: DataFrame, top: int = TOP, absorbed: int = ABSORBED) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then text.

    Needs ``text`` and ``lang``; other columns are not read. Words are
    lower-cased (A-Z) runs without blanks and tabs; punctuation and line ends
    part phrases. Phrases have two or three words and occur ``LEAST`` times
    or more. A pair goes if ``absorbed`` percent of its occurrences or more
    lie in one longer phrase. Null texts are empty, a null language is
    ``und``; repeated rows count as often as they occur.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the parts of its weakest cut, ``n`` words of the
    language in all, and ``score``.
    """
    documents = documents.select("lang", "text").where("text is not null")
    words = saved(_total(documents.mapInArrow(_words, _COUNTS)), "words")
    pairs = saved(_total(documents.mapInArrow(_pairs(_chosen(words)), _COUNTS)), "pairs")
    counts = words.unionByName(pairs)
    pairs = _counted(
        pairs.withColumnRenamed("n", "a"), words,
        l=F.substring_index("phrase", " ", 1), r=F.substring_index("phrase", " ", -1),
    )
    pairs = pairs.withColumn("score", _millionths(F.col("a"), F.col("l"), F.col("r"))).withColumn("bound", _millionths(F.col("a"), F.col("l"), F.col("a")))
    pairs = saved(pairs, "scored-pairs")

    ahead = AHEAD * top
    floor = saved(_value_at(pairs, "bound", ahead), "frontier")
    while True:
        found = saved(_settled(documents, counts, pairs, floor, absorbed), "phrases")
        reached = _value_at(found, "score", top).withColumnRenamed("floor", "reached")
        # A language is complete when its last place is worth the floor. If it
        # has fewer phrases than places, the frontier grows.
        ahead *= 8
        further = _value_at(pairs, "bound", ahead).withColumnRenamed("floor", "further")
        both = floor.join(reached, "lang", "left").join(further, "lang").fillna(0, ["reached"])
        now = F.least("floor", F.when(F.col("reached") > 0, F.col("reached")).otherwise(F.col("further")))
        both = saved(both.select("lang", F.col("floor").alias("before"), now.alias("floor")), "frontier")
        if both.where("floor < before").isEmpty():
            break
        floor = both.select("lang", "floor")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))).orderBy(*order)
    first = found.join(both.select("lang", "floor"), "lang").where("score >= floor").withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return first.join(words.where("phrase = ''").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents table."""
    return strongest_phrases(read_table(spark, folder, "documents"))
