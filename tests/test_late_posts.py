"""Posts that arrive twice, out of order and weeks late are all taken once."""

import datetime as dt
import json

from feedloom.streaming.ingest import read_ingest_counts, stream_actions, stream_ingest_counts

SCHEMA = "post_id bigint, received_at timestamp, body string"


def posts():
    """Made-up rating posts, newest first, each third one delivered twice; the
    last one is corrupt."""
    day = dt.datetime(2026, 3, 28, 12)
    rows = [(i, day - dt.timedelta(days=i), json.dumps({"userId": i, "newsId": 5, "rating": 1})) for i in range(20)]
    rows.append((20, day - dt.timedelta(days=20), "{broken"))
    return rows + rows[::3]


def run(spark, tmp_path, start):
    """One file per micro-batch, with a stop and restart half way."""
    source = str(tmp_path / "posts")
    rows = posts()
    for part in (rows[:14], rows[14:]):
        for i in range(0, len(part), 5):
            spark.createDataFrame(part[i : i + 5], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        start(stream).awaitTermination()


def test_every_post_is_written_once(spark, tmp_path):
    log, bad, checkpoint = (str(tmp_path / n) for n in ("log", "bad", "checkpoint"))
    run(spark, tmp_path, lambda s: stream_actions(s, log, bad, checkpoint))
    users = [r["userId"] for r in spark.read.schema("userId bigint").json(log).collect()]
    assert sorted(users) == list(range(20))
    assert spark.read.json(bad).count() == 1


def test_every_post_is_counted_once_on_its_day(spark, tmp_path):
    out, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    run(spark, tmp_path, lambda s: stream_ingest_counts(s, out, checkpoint))
    days = read_ingest_counts(spark, out).collect()
    assert len(days) == 21
    assert {r["posts"] for r in days} == {1}
    assert sum(r["admitted"] for r in days) == 20 and sum(r["rejected"] for r in days) == 1
