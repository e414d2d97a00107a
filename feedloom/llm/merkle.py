"""Merkle manifest of a table: one root that any changed row breaks, and a
short proof for every row.

Rows are the leaves of one tree per group; the roots of the groups are the
leaves of a last tree. Each eight neighbours of a level become one node of
the next, the last run of a level as many as are left.

1. Leaves are numbered inside their group over a range-partitioned sort.
2. Builders take aligned blocks of leaves and append nodes to the log of the
   tree as soon as they are complete, children before parents. The nodes of a
   block are one run of the log. Further builders do the same over the roots
   of the blocks, until one node is left.
3. How many nodes a tree has completed before any node follows from sizes of
   subtrees alone, so proofs fetch siblings by their position in the log.

No task holds more than one block of a tree, and proofs are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from feedloom.operators.ordering import dense_positions
from feedloom.session import saved

# A node has 2 ** FANOUT_BITS children.
FANOUT_BITS = 3
# A builder completes so many levels above the nodes it is given.
BUILDER_LEVELS = 3

# Bytes of a digest.
SIZE = 32
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))
_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_LOG = StructType([StructField(c, LongType()) for c in ("tree", "leaves", "builder", "block", "level", "index", "position")] + [StructField("nodes", BinaryType())])


def _count(leaves: int, level: int) -> int:
    """Nodes that a tree has at a level."""
    return -(-leaves >> FANOUT_BITS * level)


def _height(leaves: int) -> int:
    level = 0
    while _count(leaves, level) > 1:
        level += 1
    return level


def log_position(level: int, index: int, leaves: int) -> int:
    """Place of a node in the log of a tree: how many nodes are complete
    before it."""
    end = min((index + 1) << FANOUT_BITS * level, leaves)
    done = sum(_count(end, below) for below in range(level + 1))
    while index:
        index >>= FANOUT_BITS
        done += index
    return done - 1


def append_nodes(digests: list[bytes], first: int, level: int, leaves: int, levels_up: int) -> Iterator[tuple[int, int, bytes]]:
    """(level, index, digest) of the nodes above ``digests``, the nodes from
    ``first`` on of a level, and of these themselves, as they complete."""
    open_nodes: list[list[bytes]] = [[] for _ in range(levels_up + 1)]
    for index, digest in enumerate(digests, first):
        at = level
        open_nodes[0].append(digest)
        yield at, index, digest
        while at < level + levels_up and (last := _count(leaves, at) - 1) and ((index + 1) % (1 << FANOUT_BITS) == 0 or index == last):
            children = open_nodes[at - level]
            digest = hashlib.sha256(b"".join(children).hex().encode()).digest()
            children.clear()
            at, index = at + 1, index >> FANOUT_BITS
            open_nodes[at - level].append(digest)
            yield at, index, digest


def _build(builder: int, levels_up: int):
    """Runs of the log for blocks of nodes of level ``builder``. Builders of
    leaves write a block as one run, further ones a run for each new node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tree, leaves, block, digests in zip(*(batch.column(k).to_pylist() for k in range(4))):
                first = block << FANOUT_BITS * levels_up
                nodes = list(append_nodes([bytes.fromhex(d) for d in digests], first, builder, leaves, levels_up))
                if builder:
                    found += [(tree, leaves, builder, block, at, i, log_position(at, i, leaves), d) for at, i, d in nodes if at > builder]
                else:
                    found.append((tree, leaves, builder, block, *nodes[-1][:2], log_position(0, first, leaves), b"".join(d for _, _, d in nodes)))
            columns = list(zip(*found)) or [()] * len(_LOG)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == len(_LOG) - 1 else pa.int64()) for k, c in enumerate(columns)], names=_LOG.names)

    return run


def _digest() -> Column:
    """Digest of the last node of a run."""
    return F.lower(F.hex(F.substring("nodes", -SIZE, SIZE))).alias("digest")


def _blocks(nodes: DataFrame, levels_up: int, *more: str) -> DataFrame:
    """Blocks of nodes (tree, leaves, place, digest) in order; columns of
    ``more`` become lists beside the digests."""
    block = F.shiftright("place", FANOUT_BITS * levels_up).alias("block")
    rows = nodes.groupBy("tree", "leaves", block).agg(F.array_sort(F.collect_list(F.struct("place", "digest", *more)), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("rows"))
    return rows.select("tree", "leaves", "block", F.col("rows.digest").alias("digests"), *[F.col(f"rows.{c}").alias(c) for c in more])


def append_log(blocks: DataFrame, levels_up: int) -> DataFrame:
    """The logs of all trees whose leaves stand in ``blocks``: runs of
    ``nodes``, the first of them at ``position`` of the log of ``tree``;
    ``level`` and ``index`` are those of the last node of a run."""
    most = blocks.agg(F.max("leaves")).first()[0] or 0
    level, log = 0, saved(blocks.select("tree", "leaves", "block", "digests").mapInArrow(_build(0, levels_up), _LOG), "merkle-log")
    newest = log
    while most > 1 << FANOUT_BITS * (level := level + levels_up):
        roots = newest.where((F.col("level") == level) & (F.col("leaves") > 1 << FANOUT_BITS * level))
        roots = _blocks(roots.select("tree", "leaves", F.col("index").alias("place"), _digest()), levels_up)
        newest = saved(roots.mapInArrow(_build(level, levels_up), _LOG), "merkle-log")
        log = log.unionByName(newest)
    return log


def _siblings(levels_up: int):
    """Log positions of the siblings that all proofs of a block share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tree, leaves, block in zip(*(batch.column(k).to_pylist() for k in range(3))):
                own = block
                for level in range(levels_up, _height(leaves)):
                    first = own >> FANOUT_BITS << FANOUT_BITS
                    for index in range(first, min(first + (1 << FANOUT_BITS), _count(leaves, level))):
                        found.append((tree, block, level, index - own, log_position(level, index, leaves)))
                    own >>= FANOUT_BITS
            columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["tree", "block", "level", "beside", "position"])

    return run


def _prove(levels_up: int):
    """A proof for each leaf of a block: siblings from the block's own run of
    the log, then those that the block shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                leaves, block, nodes, shared, rows = (batch.column(c)[i] for c in ("leaves", "block", "nodes", "shared", "row"))
                leaves, block, nodes = leaves.as_py(), block.as_py(), nodes.as_py().hex()
                shared = [(level["before"], level["after"]) for level in shared.as_py()]
                first = block << FANOUT_BITS * levels_up
                start, levels = log_position(0, first, leaves), []
                for level in range(min(levels_up, _height(leaves))):
                    end = min((block + 1) << FANOUT_BITS * (levels_up - level), _count(leaves, level))
                    at = [2 * SIZE * (log_position(level, index, leaves) - start) for index in range(first >> FANOUT_BITS * level, end)]
                    levels.append("".join(nodes[k : k + 2 * SIZE] for k in at))
                proofs = []
                for own in range(len(rows)):
                    proof = []
                    for level in levels:
                        run = own >> FANOUT_BITS << FANOUT_BITS
                        proof.append((level[2 * SIZE * run : 2 * SIZE * own], level[2 * SIZE * (own + 1) : 2 * SIZE * (run + (1 << FANOUT_BITS))]))
                        own >>= FANOUT_BITS
                    proofs.append(proof + shared)
                top = [batch.column(c).take(pa.array([i] * len(rows))) for c in ("subroot", "root")]
                yield pa.RecordBatch.from_arrays([rows.values, *top, pa.array(proofs, _PROOF)], names=["row", "subroot", "root", "proof"])

    return run


def read_proofs(blocks: DataFrame, log: DataFrame, above: DataFrame, levels_up: int) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``proof`` for each row of ``blocks``.
    ``above`` has for every tree both roots and the levels with which its
    proofs go on."""
    nodes = log.select("tree", (F.col("position") + F.octet_length("nodes") / SIZE - 1).cast("bigint").alias("position"), _digest())
    found = blocks.select("tree", "leaves", "block").mapInArrow(_siblings(levels_up), "tree bigint, block bigint, level bigint, beside bigint, position bigint")
    found = found.join(nodes, ["tree", "position"]).groupBy("tree", "block", "level")
    side = lambda chosen: F.array_join(F.sort_array(F.collect_list(F.when(chosen, F.struct("beside", "digest"))))["digest"], "")
    found = found.agg(side(F.col("beside") < 0).alias("before"), side(F.col("beside") > 0).alias("after"))
    levels = F.sort_array(F.collect_list(F.struct("level", "before", "after")))
    shared = found.groupBy("tree", "block").agg(F.transform(levels, lambda x: F.struct(x["before"], x["after"])).cast(PROOF).alias("shared"))

    runs = log.where("builder = 0").select("tree", "block", "nodes")
    whole = blocks.join(runs, ["tree", "block"]).join(shared, ["tree", "block"], "left").join(above, "tree")
    levels = F.concat(F.coalesce("shared", F.array().cast(PROOF)), "above").alias("shared")
    roots = [StructField("subroot", StringType()), StructField("root", StringType())]
    rows = StructType([StructField("row", blocks.schema["row"].dataType.elementType), *roots, StructField("proof", PROOF)])
    return whole.select("leaves", "block", "nodes", "subroot", "root", levels, "row").mapInArrow(_prove(levels_up), rows)


def _roots(log: DataFrame) -> DataFrame:
    """(tree, digest) of the last node of every tree."""
    return log.where(f"index = 0 and leaves <= shiftleft(1L, cast({FANOUT_BITS} * level as int))").select("tree", _digest())


def prove(leaves: DataFrame, group: str, key: str, digest: str, levels_up: int = BUILDER_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (root of its group's tree), ``root`` (of
    all) and ``proof``: for every level from the leaf to the root the digests
    ``before`` and ``after`` its own, joined. Columns of these names are
    replaced; all others stay.

    Leaves of a group are ordered by ``key`` and, where that repeats, by
    ``digest``; groups by their name. Null groups and keys come first; a null
    group is a tree of its own. A tree of one leaf is that leaf. An empty
    table gives an empty result. A task holds the 8 ** ``levels_up`` rows of
    a builder at once, so pass digests of long texts, not the texts.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    named = saved(leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*leaves.columns).alias("row")), "leaves")
    placed = dense_positions(named, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.col("digest")], "place")
    # The first place of a group names its tree, which keeps their order.
    trees = placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("leaves"))
    placed = placed.alias("l").join(trees.alias("t"), F.col("l.group").eqNullSafe(F.col("t.group")))
    blocks = saved(_blocks(placed.select("tree", "leaves", (F.col("place") - F.col("tree")).alias("place"), "digest", "row"), levels_up, "row"), "blocks")
    log = append_log(blocks, levels_up)

    tops = saved(_roots(log), "subroots")
    ranked = dense_positions(tops, [F.col("tree")], "place").select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(tops.count()).cast("bigint").alias("leaves"), "place", "digest", F.struct("tree", "digest").alias("row")
    )
    top_blocks = saved(_blocks(ranked, levels_up, "row"), "blocks")
    top_log = append_log(top_blocks, levels_up)
    end = _roots(top_log).select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("above"))
    above = read_proofs(top_blocks, top_log, end, levels_up).select("row.tree", F.col("row.digest").alias("subroot"), "root", F.col("proof").alias("above"))
    return read_proofs(blocks, log, saved(above, "group-proofs"), levels_up).select("row.*", "subroot", "root", "proof")


def field_digest(*fields: Column) -> Column:
    """Digest of a row: every field as its length in bytes, a colon and its
    value, or ``-`` where it is null."""
    text = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
