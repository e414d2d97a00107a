"""Bulk loads and training outputs on small made-up tables."""

import logging
from feedloom.plans import ingest
from feedloom.sources.jsonlines import read_actions, read_articles


def test_load_corpus_numbers_articles_and_counts_them(spark, tmp_path, caplog):
    files = spark.createDataFrame(
        [("file:/c/a/One.x.txt", b" first \n line"), ("file:/c/a/empty.txt", b" \n"), ("file:/c/b/Two.txt", b"second")], "path string, content binary"
    )
    meta = spark.createDataFrame([("file:/c/b/Two.txt", ["x", None, "y"], 5, "20260301")] * 2, "path string, tags array<string>, pv bigint, publish_time string")
    out = str(tmp_path / "catalogue")
    with caplog.at_level(logging.INFO):
        loaded = {r["source"]: r["loaded"] for r in ingest.load_corpus(files, meta, out, 7).collect()}
    assert loaded == {"a": 1, "b": 1}
    assert "b: 1 articles loaded" in caplog.text
    rows = {r["news_id"]: r for r in read_articles(spark, out).collect()}
    assert sorted(rows) == [7, 8]
    assert (rows[7]["title"], rows[7]["content"], rows[7]["tag"]) == ("One", "firstline", None)
    assert (rows[8]["title"], rows[8]["tag"], rows[8]["pv"]) == ("Two", "x,y", 5)


def test_load_raw_actions_reports_the_number_appended(spark, tmp_path):
    raw = spark.createDataFrame(
        [("7", "00123X", 5.0), ("7", "1234", 0.0), ("2147483648", "10", 1.0), ("7", "5", 1.0), (None, "10", 1.0)], "a string, b string, c double"
    )
    out = str(tmp_path / "log")
    assert ingest.load_raw_actions(raw, out) == 2
    assert sorted((r["user_id"], r["news_id"], r["rating"]) for r in read_actions(spark, out, keep_corrupt=False).collect()) == [(7, 123, 0.0), (7, 123, 5.0)]
