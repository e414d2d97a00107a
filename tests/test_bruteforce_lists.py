"""The scalable list jobs agree with direct definitions on the odd tables."""

import os

import pytest

from feedloom.operators.actions import valid_actions
from feedloom.plans.feeds import blend, tag_lists_for
from feedloom.plans.requests import valid_requests
from feedloom.sources.tables import read_table
from tests import bruteforce


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "sf0.001")
    reqs = read_table(spark, folder, "feed_requests")
    arts = read_table(spark, folder, "news_articles")
    acts = valid_actions(read_table(spark, folder, "action_log"))
    return reqs, arts, acts


def _lists(df):
    got = {}
    for r in df.collect():
        got.setdefault((r.request_id, r.list_no), []).append((r.pos, r.news_id))
    return {key: [i for _, i in sorted(v)] for key, v in got.items()}


@pytest.mark.parametrize("k,exact", [(500, False), (3, False), (7, True)])
def test_tag_lists_equal_direct_definition(tables, k, exact):
    reqs, arts, acts = tables
    got = _lists(tag_lists_for(reqs, arts, acts, k, exact=exact))
    expected = bruteforce.tag_lists(
        valid_requests(reqs).toPandas(), arts.toPandas(), acts.toPandas(), k, exact=exact
    )
    assert got == expected


def test_blend_equals_fold_of_lists(tables):
    reqs, arts, acts = tables
    lists = tag_lists_for(reqs, arts, acts, 4)
    feed = blend(lists, None).collect()
    by_req = {}
    for r in feed:
        by_req.setdefault(r.request_id, []).append((r.pos, r.news_id))
    per_list = _lists(lists)
    for rid, rows in by_req.items():
        nos = sorted(n for (q, n) in per_list if q == rid)
        expected = bruteforce.fold([per_list[(rid, n)] for n in nos])
        assert [i for _, i in sorted(rows)] == expected
        assert sorted(p for p, _ in rows) == list(range(len(rows)))
