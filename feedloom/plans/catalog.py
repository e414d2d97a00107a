"""Jobs over the article catalogue: hot order, tag matching, per-tag tops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.catalog import hot_order, catalogue, join_tags as match_tags, like_pattern, rank_within
from feedloom.operators.ordering import dense_positions
from feedloom.plans.requests import split_request_tags, valid_requests
from feedloom.sources.tables import read_table


def ranked_hot(articles: DataFrame) -> DataFrame:
    """Whole catalogue in hot order: pv desc, publish_time desc (as text),
    NULLs last in both, then news_id; ``pos`` is the 0-based place."""
    cat = catalogue(articles).select("news_id", "pv", "publish_time")
    return dense_positions(cat, hot_order(), "pos")


def requested_tags(requests: DataFrame) -> DataFrame:
    """(request_id, user_id, list_no, tag) of the valid requests."""
    return split_request_tags(valid_requests(requests))


def top_per_tag_lists(tags: DataFrame, articles: DataFrame, k: int, exact: bool = False) -> DataFrame:
    """(req_tag, pos, news_id): the first ``k`` matching catalogue rows of
    each distinct tag in hot order."""
    cat = catalogue(articles).select("news_id", "tag", "pv", "publish_time")
    ranked = rank_within(match_tags(tags, cat, exact), "req_tag", hot_order(), k)
    return ranked.select("req_tag", F.col("rank").cast("int").alias("pos"), "news_id")


# ---- jobs of (spark, folder) -------------------------------------------------


def hot_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalogue in hot order with 0-based positions."""
    return ranked_hot(read_table(spark, folder, "news_articles")).select(
        "pos", "news_id", "pv", "publish_time"
    )


def match_tag(spark: SparkSession, folder: str, tag: str = "足球") -> DataFrame:
    """Catalogue rows whose tag string matches one requested tag."""
    cat = catalogue(read_table(spark, folder, "news_articles"))
    return cat.where(F.like(F.col("tag"), like_pattern(F.lit(tag)))).select("news_id", "tag")


def join_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct requested tag paired with each catalogue row it matches."""
    tags = requested_tags(read_table(spark, folder, "feed_requests"))
    cat = catalogue(read_table(spark, folder, "news_articles")).select("news_id", "tag")
    return match_tags(tags, cat).select("req_tag", "news_id", "tag")


def top_per_tag(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """The hottest ``k`` catalogue rows of each requested tag."""
    tags = requested_tags(read_table(spark, folder, "feed_requests"))
    return top_per_tag_lists(tags, read_table(spark, folder, "news_articles"), k)


def tag_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct requested tag: requests asking for it and catalogue
    rows it matches."""
    tags = requested_tags(read_table(spark, folder, "feed_requests"))
    cat = catalogue(read_table(spark, folder, "news_articles")).select("news_id", "tag")
    asked = tags.groupBy(F.col("tag").alias("req_tag")).agg(F.count(F.lit(1)).alias("requests"))
    matched = match_tags(tags, cat).groupBy("req_tag").agg(F.count(F.lit(1)).alias("matches"))
    return asked.join(matched, "req_tag", "left").select(
        "req_tag", "requests", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )


# Reference SQL (DuckDB dialect) for tests: what the jobs above compute.
HOT_ARTICLES_SQL = """
SELECT row_number() OVER (ORDER BY pv DESC NULLS LAST, publish_time DESC NULLS LAST, news_id) - 1 AS pos,
       news_id, pv, publish_time
FROM news_articles WHERE news_id IS NOT NULL
"""

MATCH_TAG_SQL = """
SELECT news_id, tag FROM news_articles
WHERE news_id IS NOT NULL AND tag LIKE '%足球%'
"""
