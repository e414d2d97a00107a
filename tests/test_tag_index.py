"""Stored tag rankings, their depths, salted match-all tags and list lengths."""

import pytest
from pyspark.sql import functions as F

from feedloom.operators.catalog import join_tags
from feedloom.operators.actions import seen_items
from feedloom.plans.catalog import requested_tags
from feedloom.plans.feeds import read_matches

ARTICLES = "news_id bigint, tag string, pv bigint, publish_time string"


@pytest.fixture(scope="module")
def articles(spark):
    return spark.createDataFrame([(i, "ab,cd" if i % 3 else "ab", 1000 - i, None) for i in range(300)], ARTICLES)


def wanted(spark, *rows):
    return spark.createDataFrame(rows, "user_id bigint, tag string, request_id bigint, list_no int")


def test_what_a_reader_has_read_counts_only_for_its_tags(spark, articles):
    read = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (1, 999), (2, 3)], "user_id bigint, news_id bigint")
    rows = read_matches(wanted(spark, (1, "cd", 1, 0), (1, "ab", 1, 1), (2, "cd", 2, 0), (3, "ab", 3, 0)), articles, read)
    assert {(r.user_id, r.req_tag): r.hidden for r in rows.collect()} == {(1, "cd"): 2, (1, "ab"): 3, (2, "cd"): 0, (3, "ab"): 0}


def test_tags_that_match_any_row_meet_it_in_one_part(spark, articles):
    tags = spark.createDataFrame([("",), ("%",), ("_b%",), ("cd",), ("none",)], "tag string")
    got = join_tags(tags, articles.unionByName(articles.limit(5)), part_rows=20)
    assert got.columns == [*articles.columns, "req_tag"]
    assert {r["req_tag"]: r["n"] for r in got.groupBy("req_tag").agg(F.count("*").alias("n")).collect()} == {"": 305, "%": 305, "_b%": 305, "cd": 203}
