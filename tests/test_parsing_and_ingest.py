import json

from feedloom.functions.charset import decode_bytes
from feedloom.functions.text import flatten_lines, title_from_path
from feedloom.operators.actions import int32_ids, normalize_raw_actions
from feedloom.plans.requests import request_log, split_request_tags


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, method string, url string, body string")


def test_get_requests(spark):
    rows = [
        (1, "GET", "/getrecommend?userid=276729&tag=%E6%97%85%E6%B8%B8,AI", None),
        (2, "GET", "/getrecommend?tag=a+b&userid=%2B12", None),
        (3, "GET", "/getrecommend?userid=1&userid=2&tag=x", None),
        (4, "GET", "/getrecommend?userid=7", None),
        (5, "GET", "/getrecommend?userid=u7&tag=x", None),
        (6, "GET", "/getrecommend?userid=7&tag=100%", None),
        (7, "GET", "/getrecommend?userid=7&tag=", None),
    ]
    got = {r.request_id: (r.user_id, r.tags, r.valid) for r in request_log(_requests(spark, rows)).collect()}
    assert got[1] == (276729, "旅游,AI", True)
    assert got[2] == (12, "a b", True)
    assert got[3] == (2, "x", True)
    assert got[4] == (None, None, False)
    assert got[5] == (None, None, False)
    assert got[6] == (7, "100%", True)
    assert got[7] == (7, "", True)


def test_post_requests(spark):
    bodies = [
        {"userId": "42", "userTags": "AI"},
        {"userId": 42.9, "userTags": "x"},
        {"userId": "42.5", "userTags": "x"},
        {"userTags": "x"},
        {"userId": 5, "userTags": 3},
    ]
    rows = [(i, "POST", "/getrecommend", json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [(10, "POST", "/getrecommend", '{"userId": 1, "userId": 9, "userTags": "t"}'), (11, "POST", "/getrecommend", '{"userId": 1,')]
    got = {r.request_id: (r.user_id, r.tags, r.valid) for r in request_log(_requests(spark, rows)).collect()}
    assert got[0] == (42, "AI", True)
    assert got[1] == (42, "x", True)
    assert got[2][2] is False and got[3][2] is False and got[4][2] is False
    assert got[10] == (9, "t", True)
    assert got[11][2] is False


def test_split_tags_keeps_first_occurrence_and_blanks(spark):
    df = spark.createDataFrame([(1, 7, "a,a"), (2, 7, ""), (3, 7, "a, b")], "request_id bigint, user_id bigint, tags string")
    got = sorted((r.request_id, r.list_no, r.tag) for r in split_request_tags(df).collect())
    assert got == [(1, 0, "a"), (2, 0, ""), (3, 0, "a"), (3, 1, " b")]


def test_raw_action_cleaning_cases(spark):
    rows = [
        ("7", "00123X", 5.0), ("7", "1234", 0.0), ("-3", "50", 99.0),
        ("2147483647", "21474836470", 1.0), ("2147483648", "10", 1.0), ("7", "21474836480", 1.0),
        ("7", "5", 1.0), ("7", "B0012", 1.0), ("7", None, 1.0), (" 12 ", "+7X", 1.0), ("guest", "12X", 1.0),
    ]
    raw = spark.createDataFrame(rows, "user_ref string, news_ref string, rating double")
    got = sorted(tuple(r) for r in int32_ids(normalize_raw_actions(raw), "user_id", "news_id").collect())
    assert got == sorted([(7, 123, 5.0), (7, 123, 0.0), (-3, 5, 99.0), (2147483647, 2147483647, 1.0), (12, 7, 1.0)])


def test_corpus_text(spark):
    df = spark.createDataFrame(
        [("file:/c/src/a.b.txt", " x \r\n\n y z \n"), ("file:/c/src/新闻 一.txt", "　段落\n"), ("file:/c/src/.h", " \n\n")],
        "path string, text string",
    )
    got = {r.path: (r.t, r.c) for r in df.select("path", title_from_path("path").alias("t"), flatten_lines("text").alias("c")).collect()}
    assert got["file:/c/src/a.b.txt"] == ("a", "xy z")
    assert got["file:/c/src/新闻 一.txt"] == ("新闻 一", "　段落")
    assert got["file:/c/src/.h"] == ("", "")


def test_decode_bytes_rule():
    text = "新闻一段中文内容"
    assert decode_bytes(text.encode("gbk")) == ("GBK", text)
    assert decode_bytes(text.encode("utf-8")) == ("UTF-8", text)
    assert decode_bytes(b"") == ("UTF-8", "")
    assert decode_bytes(text.encode("utf-16")) == ("UTF-16", text)
    assert decode_bytes(text.encode("utf-8") + b"\xff") == ("UTF-8-lossy", text)
    assert decode_bytes(bytes(range(128, 256)) * 3)[0] is None


def test_posts_without_any_record_are_read_and_rejected(spark, tmp_path):
    """The posts are made up; one holds an empty list."""
    from feedloom.plans.ingest import action_reject_counts

    tables = {
        "action_log": ([(1, 2, 3.0), (1, None, 3.0)], "user_id bigint, news_id bigint, rating double"),
        "db_actions": ([("1", "2X", 1.0), ("x", "2X", 1.0), ("1", "", 1.0)], "user_ref string, news_ref string, rating double"),
        "action_posts": ([(1, "[]"), (1, "[]"), (2, '{"userId": 1, "newsId": 2}'), (3, "{")], "post_id bigint, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["source"]: tuple(r)[1:] for r in action_reject_counts(spark, str(tmp_path)).collect()}
    assert got == {"action_log": (2, 1, 1), "db_actions": (3, 1, 2), "action_posts": (3, 1, 2)}
