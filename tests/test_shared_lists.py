"""Lists kept as cuts of shared rankings."""

from itertools import groupby

import pytest

from feedloom.operators import shared_lists
from feedloom.plans.feeds import cut_tag_lists, lists_by_tag_for, tag_lists_for, whole_tag_lists
from tests.fixtures import CASES, actions_df, articles_df, requests_df


def test_only_skipped_ranks_are_kept_for_a_reader(spark):
    articles = spark.createDataFrame([(i, "ab", 1000 - i, None) for i in range(100)], "news_id bigint, tag string, pv bigint, publish_time string")
    asked = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "none")], "user_id bigint, tag string")
    read = spark.createDataFrame([(1, i, 5.0) for i in (0, 3, 12, 40)], "user_id bigint, news_id bigint, rating double")
    cuts, ranked = cut_tag_lists(asked, articles, read, 10)
    assert {(r.user_id, r.n, r.length, tuple(r.skipped)) for r in cuts.collect()} == {(1, 10, 20, (0, 3)), (2, 10, 10, ())}
    assert ranked.count() < 100


@pytest.mark.parametrize("copied", [shared_lists.COPIED_ITEMS, 0])
def test_lists_are_whole_however_rankings_meet_them(spark, monkeypatch, copied):
    monkeypatch.setattr(shared_lists, "COPIED_ITEMS", copied)
    args = requests_df(spark), articles_df(spark), actions_df(spark)
    lists = {(r.request_id, r.list_no): r["items"] for r in lists_by_tag_for(args[0], whole_tag_lists(*args)).collect()}
    assert lists == {(rid, no): ids for rid, _, _, tags, *_ in CASES for no, ids in enumerate(tags)}
    assert tag_lists_for(*args).count() == sum(map(len, lists.values()))
