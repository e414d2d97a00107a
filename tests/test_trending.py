"""Day rankings from a stream of rating posts made up for the test."""

import datetime as dt
import json

from feedloom.streaming.ingest import read_trending_articles, stream_trending_articles

SCHEMA = "post_id bigint, sent_at timestamp, received_at timestamp, body string"
NOON = dt.datetime(2026, 3, 10, 12)


def post(i, day, user, article, rating, sent=True):
    received = NOON + dt.timedelta(days=day if not sent else 9)
    return i, NOON + dt.timedelta(days=day) if sent else None, received, json.dumps({"userId": user, "newsId": article, "rating": rating})


def test_late_and_repeated_posts_count_once_on_their_day(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("posts", "out", "checkpoint"))
    rows = [post(1, 0, 1, 5, 3), post(2, 0, 1, 5, 4), post(3, 0, 2, 6, 1), post(4, 0, 2, 7, 0), post(5, 1, 1, 6, 2, sent=False)]
    late = [post(6, 0, 3, 6, 9), post(1, 0, 1, 5, 3), post(7, 0, 4, 6, 9), (8, NOON, NOON, "{broken")]
    for part in (rows, late):
        for i in range(0, len(part), 2):
            spark.createDataFrame(part[i : i + 2], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        stream_trending_articles(stream, out, checkpoint).awaitTermination()
    day = NOON.date()
    got = sorted(map(tuple, read_trending_articles(spark, out).collect()))
    assert got == [(day, 5, 1, 2, 1), (day, 6, 0, 3, 3), (day + dt.timedelta(days=1), 6, 0, 1, 1)]
