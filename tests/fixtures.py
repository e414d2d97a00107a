"""Small hand-made tables with known feeds (ratings and tags are invented)."""

import json

ARTICLES = [
    # news_id, tag, pv, publish_time
    (1, "音乐,歌手", 900, "20260201"),
    (2, "音乐,探险", 900, "20260203"),
    (3, "探险,海洋", 700, "20260202"),
    (4, "冰超,球类", 500, "20260205"),
    (5, "沙超,球类", 500, "20260205"),
    (6, "音乐,短片", 100, "20260204"),
    (7, None, 9999, "20260201"),
    (8, "音乐,速递", None, "20260205"),
]

ACTIONS = [
    # user_id, news_id, rating, prediction
    (10, 1, 8.0, 7.5),
    (10, 2, 0.0, 0.5),
    (20, 1, 9.0, 8.8),
    (20, 3, 7.0, 6.9),
    (20, 4, 5.0, 5.2),
    (30, 3, 10.0, 9.4),
    (30, 6, 2.0, 2.3),
    (40, 5, 0.0, 0.0),
]

# request_id, user_id, tags, expected tag lists, pooled CF list, feed
CASES = [
    (1, 10, "音乐,探险", [[2, 6, 8], [2, 3]], [3, 3, 4, 6, 5], [2, 3, 2, 3, 6, 4, 3, 6, 8, 5]),
    (2, 99, "音乐", [[2, 1, 6, 8]], [], [2, 1, 6, 8]),
    (3, 99, "超", [[4, 5]], [], [4, 5]),
    (4, 99, "乐_探", [[2]], [], [2]),
    (5, 99, "", [[2, 1, 3, 4, 5, 6, 8]], [], [2, 1, 3, 4, 5, 6, 8]),
    (6, 99, "探险,探险", [[2, 3]], [], [2, 3]),
    (7, 99, "音乐,探险,球类", [[2, 1, 6, 8], [2, 3], [4, 5]], [], [2, 4, 2, 5, 1, 3, 6, 8]),
    (8, 40, "球类", [[4, 5]], [3, 1, 1, 3, 4, 6, 2], [4, 3, 5, 1, 1, 3, 4, 6, 2]),
    (9, 20, "飞艇", [[]], [6, 2, 5], [6, 2, 5]),
    (10, 99, "飞艇", [[]], [], []),
]


def articles_df(spark):
    rows = [(i, f"title{i}", t, p, "src", "body", pv) for i, t, pv, p in ARTICLES]
    return spark.createDataFrame(
        rows,
        "news_id bigint, title string, tag string, publish_time string, source string, content string, pv bigint",
    )


def actions_df(spark):
    return spark.createDataFrame(
        [(u, i, r) for u, i, r, _ in ACTIONS], "user_id bigint, news_id bigint, rating double"
    )


def pool_df(spark):
    return spark.createDataFrame(ACTIONS, "user_id bigint, news_id bigint, rating double, prediction double")


def requests_df(spark, cases=CASES):
    rows = [
        (rid, "POST", "/getrecommend", json.dumps({"userId": u, "userTags": t}, ensure_ascii=False))
        for rid, u, t, *_ in cases
    ]
    return spark.createDataFrame(rows, "request_id bigint, method string, url string, body string")


def lists_of(df, key="request_id"):
    """{request_id: [ids in pos order]} from (request_id, pos, news_id) rows."""
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r[key], r["pos"])):
        out.setdefault(r[key], []).append(r["news_id"])
    return out
