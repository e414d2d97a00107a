"""Streaming ingest: posted articles and ratings appended as they arrive.

Both jobs checkpoint their progress; a restart from the checkpoint neither
loses nor repeats a record:

* articles go through Spark's file sink, which commits each micro-batch's
  files in its own log (exactly once);
* ratings go through ``foreachBatch``, writing each micro-batch into a
  folder named by its batch id with overwrite, so a replayed batch replaces
  its own output instead of adding to it. Corrupt bodies and rejected
  records are quarantined with a reason beside the rating log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.records import admitted_records
from feedloom.schemas import ARTICLE_RENAMES


def stream_articles(posted: DataFrame, catalogue_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of posted article records (posted field names, as
    read with the fixed schema) to the catalogue folder."""
    cols = [F.col(f"`{src}`") for src in ARTICLE_RENAMES]
    return (
        posted.select(*cols)
        .writeStream.format("json")
        .option("path", catalogue_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def utc_day(received_at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(received_at.cast("timestamp")) / 86_400_000_000).cast("int"))


def once(posts: DataFrame) -> DataFrame:
    """Each post of a stream once, however late its copies arrive.

    Spark keeps the ids taken as keyed state beside the checkpoint, so a batch
    looks up only its own posts, whatever came before. For long streams keep
    the state on disk: ``feedloom.session.SUGGESTED_CONF`` names the setting.
    """
    return posts.dropDuplicates(["post_id"])


def stream_actions(
    posts: DataFrame, log_dir: str, quarantine_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode posted rating payloads; append admitted records to the rating
    log (JSON lines userId, newsId, rating) and quarantine the rest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = admitted_records(batch.select("post_id", "received_at", "body")).persist()
        ok = records.where("admitted").select(
            "post_id", "elem",
            F.col("user_id").alias("userId"), F.col("news_id").alias("newsId"), "rating",
        )
        ok.write.mode("overwrite").json(f"{log_dir}/batch_id={batch_id}")
        bad = records.where(~F.col("admitted")).select("post_id", "elem", "reason", "body")
        bad.write.mode("overwrite").json(f"{quarantine_dir}/batch_id={batch_id}")
        records.unpersist()

    return (
        once(posts).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_ingest_counts(posts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-day (UTC date of received_at) counts of posts received,
    records admitted and posts rejected (no admitted record).

    Each micro-batch writes its own partial counts under its batch id
    (overwrite, so a replay replaces them); :func:`read_ingest_counts` sums
    the partials. Copies of a post are dropped before counting.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        taken = batch.withColumn("day", utc_day(F.col("received_at"))).persist()
        recs = admitted_records(taken.select("post_id", "body")).groupBy("post_id").agg(F.sum(F.col("admitted").cast("int")).alias("n"))
        admitted = F.coalesce("n", F.lit(0))
        partial = taken.select("post_id", "day").join(recs, "post_id", "left").groupBy("day").agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(admitted).alias("admitted"),
            F.sum((admitted == 0).cast("int")).alias("rejected"),
        )
        partial.write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}")
        taken.unpersist()

    return (
        once(posts).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_ingest_counts(spark, out_dir: str) -> DataFrame:
    """(day, posts, admitted, rejected) summed over every micro-batch."""
    parts = spark.read.parquet(f"{out_dir}/partials")
    return parts.groupBy("day").agg(
        F.sum("posts").cast("bigint").alias("posts"),
        F.sum("admitted").cast("bigint").alias("admitted"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    )


def stream_trending_articles(posts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rank each day's articles by how often readers opened them, in
    ``out_dir/ranking``, kept current as posts arrive.

    A post counts on the UTC day it was made (``sent_at``, else
    ``received_at``), however late it comes. Each micro-batch writes its opens
    per day under its batch id with overwrite, so a replay replaces them, and
    then ranks only the days it touched anew.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        made = batch.select("post_id", "body", utc_day(F.coalesce("sent_at", "received_at")).alias("day"))
        opens = admitted_records(made.select("post_id", "body")).where("admitted and rating > 0").join(made.select("post_id", "day"), "post_id")
        opens = opens.groupBy("day", "news_id", "user_id").agg(F.count(F.lit(1)).alias("opens")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        _replace(opens, f"{out_dir}/opens", "day", "batch_id")
        stored = spark.read.schema(OPENS).parquet(f"{out_dir}/opens")
        days = [r["day"] for r in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        touched = stored.where(F.col("day").isin(days))
        ranked = touched.groupBy("day", "news_id").agg(F.sum("opens").alias("opens"), F.count_distinct("user_id").alias("readers"))
        place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("opens"), "news_id")) - 1
        _replace(ranked.withColumn("pos", place.cast("int")), f"{out_dir}/ranking", "day")

    return (
        once(posts).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


OPENS = "news_id bigint, user_id bigint, opens bigint, day date, batch_id bigint"
RANKING = "news_id bigint, opens bigint, readers bigint, pos int, day date"


def _replace(rows: DataFrame, folder: str, *parts: str) -> None:
    """Write partitions, each in place of what it held before."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(folder)


def read_trending_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    """(day, news_id, pos, opens, readers) of every day seen so far."""
    return spark.read.schema(RANKING).parquet(f"{out_dir}/ranking").select("day", "news_id", "pos", "opens", "readers")
