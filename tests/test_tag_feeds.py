from pyspark.sql import functions as F

from feedloom.operators.interleave import dedupe_feed, interleave_fold
from feedloom.plans.feeds import lists_by_tag_for, tag_lists_for
from tests.fixtures import CASES, actions_df, articles_df, requests_df


def test_tag_lists_match_hand_derived_cases(spark):
    lists = tag_lists_for(requests_df(spark), articles_df(spark), actions_df(spark), k=500)
    got = {}
    for r in lists.collect():
        got.setdefault((r.request_id, r.list_no), []).append((r.pos, r.news_id))
    for rid, _, _, expected, _, _ in CASES:
        for list_no, ids in enumerate(expected):
            assert [i for _, i in sorted(got.get((rid, list_no), []))] == ids, (rid, list_no)


def test_lists_by_tag_keeps_empty_lists(spark):
    reqs = requests_df(spark)
    lists = tag_lists_for(reqs, articles_df(spark), actions_df(spark), k=500)
    rows = {(r.request_id, r.list_no): r.items for r in lists_by_tag_for(reqs, lists).collect()}
    assert rows[(9, 0)] == []
    assert rows[(7, 2)] == [4, 5]
    assert rows[(1, 0)] == [2, 6, 8]


def test_small_k_cuts_after_exclusion(spark):
    lists = tag_lists_for(requests_df(spark), articles_df(spark), actions_df(spark), k=2)
    got = sorted((r.pos, r.news_id) for r in lists.where("request_id = 1 and list_no = 0").collect())
    assert [i for _, i in got] == [2, 6]


def _fold(spark, lists):
    rows = [(1, ln, p, v) for ln, lst in enumerate(lists) for p, v in enumerate(lst)]
    df = spark.createDataFrame(rows, "request_id bigint, list_no int, pos int, news_id bigint")
    return [r.news_id for r in interleave_fold(df).orderBy("pos").collect()]


def test_interleave_cases(spark):
    cases = [
        ([[1, 2, 3], [4, 5, 6]], [1, 4, 2, 5, 3, 6]),
        ([[1, 2, 3, 4], [9]], [1, 9, 2, 3, 4]),
        ([[1], [7, 8, 9]], [1, 7, 8, 9]),
        ([[], [7, 8]], [7, 8]),
        ([[1, 2], [1, 2]], [1, 1, 2, 2]),
        ([[1, 2], [], [8, 9]], [1, 8, 2, 9]),
        ([[1, 2, 3], [4, 5, 6], [7, 8, 9]], [1, 7, 4, 8, 2, 9, 5, 3, 6]),
    ]
    for lists, expected in cases:
        assert _fold(spark, lists) == expected, lists


def test_dedupe_keeps_first_occurrence(spark):
    feed = spark.createDataFrame(
        [(1, p, v) for p, v in enumerate([2, 3, 2, 3, 6, 4, 3, 6, 8, 5])],
        "request_id bigint, pos int, news_id bigint",
    )
    assert [r.news_id for r in dedupe_feed(feed).orderBy("pos").collect()] == [2, 3, 6, 4, 8, 5]
