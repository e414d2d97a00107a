"""Proofs against trees built directly; rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feedloom.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def siblings(tree, place):
    found = []
    for nodes in tree[:-1]:
        run = place // 8 * 8
        found += [nodes[i] for i in range(run, min(run + 8, len(nodes))) if i != place]
        place //= 8
    return found


def made_up_rows():
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "c": 600, "é": 65, "z": 73}
    rows = [(k * 7 % 601 + 1000 * g, group) for g, (group, n) in enumerate(sizes.items()) for k in range(n)]
    return rows + [(None, "a"), (3003, "b"), (3003, "b")]


@pytest.mark.parametrize("builder_levels", [1, 3])
def test_proofs_equal_trees_built_directly(spark, builder_levels):
    table = spark.createDataFrame([(i, g, "old") for i, g in made_up_rows()], "id bigint, lang string, root string").repartition(5)
    table = table.withColumn("leaf", merkle.field_digest(F.col("id"), F.col("lang")))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, g in made_up_rows():
        groups.setdefault(g, []).append((i is not None, i or 0, digest(field(i) + field(g))))
    trees = {g: levels([d for _, _, d in sorted(rows)]) for g, rows in groups.items()}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    top = levels([trees[g][-1][0] for g in order])
    proven = merkle.prove(table, "lang", "id", "leaf", builder_levels).select(
        "*", merkle.proof_digest(F.col("proof")).alias("digest"), merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"), merkle.fold(F.sha2("leaf", 256), F.col("proof")).alias("wrong")
    )
    rows = proven.collect()
    assert len(rows) == len(made_up_rows())
    assert proven.columns[:3] == ["id", "lang", "leaf"]
    seen = {}
    for r in rows:
        tree = trees[r["lang"]]
        places = [k for k, d in enumerate(tree[0]) if d == r["leaf"]]
        place = places[seen.setdefault((r["lang"], r["leaf"]), 0)]
        seen[r["lang"], r["leaf"]] += 1
        assert (r["subroot"], r["root"], r["folded"]) == (tree[-1][0], top[-1][0], top[-1][0])
        assert r["wrong"] != r["root"]
        want = {digest("".join(siblings(tree, p) + siblings(top, order.index(r["lang"])))) for p in places}
        assert r["digest"] in want
        assert len(places) > 1 or r["digest"] == digest("".join(siblings(tree, place) + siblings(top, order.index(r["lang"]))))


def test_an_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "id bigint, lang string, leaf string")
    assert merkle.prove(table, "lang", "id", "leaf").count() == 0


def test_log_positions_follow_the_order_of_completion():
    for leaves in (1, 7, 8, 9, 64, 65, 513):
        nodes = [b"x"] * leaves
        log, level, height = [], 0, 0
        tree = levels(["x"] * leaves)
        for leaf in range(leaves):
            at, index = 0, leaf
            log.append((0, leaf))
            while at < len(tree) - 1 and (index % 8 == 7 or index == len(tree[at]) - 1):
                at, index = at + 1, index // 8
                log.append((at, index))
        assert [merkle.log_position(a, i, leaves) for a, i in log] == list(range(len(log)))
