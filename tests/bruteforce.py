"""Direct, single-machine definitions of the ranked lists, for comparison."""

import re

import pandas as pd


def like_substring(tag, t):
    """tag LIKE '%t%' with '%' and '_' wildcards and every other character
    literal."""
    if tag is None or t is None:
        return False
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in t)
    return re.search(rx, tag, re.S) is not None


def hot_sorted(articles: pd.DataFrame) -> pd.DataFrame:
    a = articles[articles.news_id.notna()].copy()
    a["pv_null"] = a.pv.isna()
    a["pt_null"] = a.publish_time.isna()
    a["neg_pv"] = -a.pv.fillna(0)
    a["pt"] = a.publish_time.fillna("")
    a = a.sort_values(["pv_null", "neg_pv", "pt_null", "pt", "news_id"], ascending=[True, True, True, False, True], kind="mergesort")
    return a


def tag_lists(requests, articles, actions, k, exact=False):
    """{(request_id, list_no): [news_id...]}; requests has request_id,
    user_id, tags (valid rows only)."""
    hot = hot_sorted(articles)
    read = actions[actions.rating > 0].groupby("user_id").news_id.apply(set).to_dict()
    out = {}
    for r in requests.itertuples():
        seen_tags = []
        for t in r.tags.split(","):
            if t not in seen_tags:
                seen_tags.append(t)
        excluded = read.get(r.user_id, set())
        for list_no, t in enumerate(seen_tags):
            if exact:
                m = [x is not None and t in x.split(",") for x in hot.tag]
            else:
                m = [like_substring(x, t) for x in hot.tag]
            ids = [i for i, ok in zip(hot.news_id, m) if ok and i not in excluded][:k]
            if ids:
                out[(r.request_id, list_no)] = [int(i) for i in ids]
    return out


def pooled_cf(requests, pool, actions, k):
    """{request_id: [news_id...]} by prediction desc, news_id asc."""
    p = pool.sort_values(["prediction", "news_id"], ascending=[False, True], kind="mergesort")
    seen = actions.groupby("user_id").news_id.apply(set).to_dict()
    out = {}
    for r in requests.itertuples():
        if r.user_id not in seen:
            continue
        s = seen[r.user_id]
        ids = [int(i) for i in p.news_id if i not in s][:k]
        if ids:
            out[r.request_id] = ids
    return out


def fold(lists):
    acc = []
    for lst in lists:
        n = min(len(acc), len(lst))
        merged = []
        for a, b in zip(acc[:n], lst[:n]):
            merged += [a, b]
        acc = merged + acc[n:] + lst[n:]
    return acc
