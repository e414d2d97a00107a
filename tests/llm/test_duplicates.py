"""Duplicate search against brute force on small texts made up for the test,
with null, empty, blank, repeated and very long ones."""

import random

import numpy as np
import pytest

from feedloom.llm import minhash, passages

SCHEMA = "doc_id bigint, text string, score int, place string"


def made_up_texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcde") for _ in range(draw.randint(1, 6)))
    base = [word() for _ in range(120)]
    texts = [None, "", " \n\t", "two words", "Two WORDS", " ".join(base), " ".join(base)]
    for edits in (1, 1, 2, 3, 5, 8, 20):
        words = list(base)
        for _ in range(edits):
            words[draw.randrange(len(words))] = word()
        texts.append("\n".join(" ".join(words[i : i + 15]) for i in range(0, len(words), 15)))
    texts += [" ".join(word() for _ in range(60)) for _ in range(5)] + [" ".join(base[40:70]) + " " + word(), "x " * 30_000, "x " * 30_000 + "y"]
    return list(enumerate(texts, start=1))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 1, "p") for i, t in made_up_texts()], SCHEMA).repartition(3).cache()


def components(ids, linked):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, words, percent):
    sets = {}
    for i, text in made_up_texts():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = components(sets, linked)
    got = {r["doc_id"]: tuple(r)[1:] for r in minhash.near_duplicates(documents, words, percent).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_repeated_passages_equal_brute_force(documents):
    first, texts = {}, {i: (t or "").split() for i, t in made_up_texts()}
    for i, w in texts.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for r in passages.remove_repeated_passages(documents).collect():
        w = texts[r["doc_id"]]
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < r["doc_id"]:
                gone.update(range(k, k + 13))
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert r["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert sum(s["end"] - s["start"] for s in r["removed"]) == len(gone)


def apart(a, b):
    """Word edit distance of two lines; what both start with does not count."""
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
