"""Strongest phrases against direct counting, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from feedloom.llm import phrases


def made_up_rows():
    draw = random.Random(11)
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("Ab aB ab AB ab ab ab ab ab ab ab ab", "rep"), ("À la carte, à la carte", None)]
    names = ["new york city", "san marino", "per se", "à la carte", "x", "y z", "ÉTÉ été"]
    for k in range(300):
        words = []
        for _ in range(draw.randint(1, 60)):
            words.append(draw.choice(names) if draw.random() < 0.4 else "w%d" % int(draw.paretovariate(0.9)))
            words.append(draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "!"]))
        rows.append(("".join(words).title() if k % 3 else "".join(words), draw.choice(["en", "fr", None, "und"])))
    return rows + rows[:40]


def directly(rows, top):
    counts, result = {}, []
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter()) if text else Counter()
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                count.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        frequent = [p for p, c in f.items() if len(p) > 1 and c >= 10]
        for p in frequent:
            a = f[p]
            if any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * f[q] >= 50 * a for q in frequent):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(result)


@pytest.mark.parametrize("top,ahead", [(2000, 4), (5, 1), (1, 1), (12, 2)])
def test_phrases_equal_direct_counting(spark, monkeypatch, top, ahead):
    monkeypatch.setattr(phrases, "AHEAD", ahead)
    table = spark.createDataFrame([(*row, 1) for row in made_up_rows()], "text string, lang string, n int").repartition(4)
    got = phrases.strongest_phrases(table, top)
    assert sorted(map(tuple, got.collect())) == directly(made_up_rows(), top)


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    a, l, r = 3_000_000_000_001, 4_000_000_000_003, 7_000_000_000_009
    row = spark.range(1).select(phrases._millionths(F.lit(a), F.lit(l), F.lit(r))).first()
    assert row[0] == 1_000_000 * a * a // (l * r)


def test_no_documents_give_no_phrases(spark):
    assert phrases.strongest_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
