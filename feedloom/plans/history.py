"""Jobs over users' rating histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.actions import read_items as read_pairs
from feedloom.operators.actions import seen_items as seen_pairs
from feedloom.operators.actions import valid_actions
from feedloom.operators.catalog import catalogue
from feedloom.plans.requests import valid_requests
from feedloom.sources.tables import read_table


def load_valid_actions(spark: SparkSession, folder: str) -> DataFrame:
    return valid_actions(read_table(spark, folder, "action_log"))


def seen_items(spark: SparkSession, folder: str) -> DataFrame:
    """Articles each user has any action on, zero ratings included."""
    return seen_pairs(load_valid_actions(spark, folder))


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    """Articles each user rated above zero at least once."""
    return read_pairs(load_valid_actions(spark, folder))


def exclude_read_for(articles: DataFrame, actions: DataFrame, user_id: int) -> DataFrame:
    """Catalogue rows whose news_id one user has not read; NULL ids never
    pass."""
    read = read_pairs(actions.where(F.col("user_id") == user_id)).select("news_id")
    return catalogue(articles).join(read, "news_id", "left_anti")


def exclude_read(spark: SparkSession, folder: str, user_id: int = 7) -> DataFrame:
    """The catalogue minus every article one user has read."""
    articles = read_table(spark, folder, "news_articles")
    return exclude_read_for(articles, load_valid_actions(spark, folder), user_id).select(
        "news_id", "title", "tag", "publish_time", "source", "content", "pv"
    )


def warm_requests(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Valid requests whose user has at least one valid rating."""
    users = actions.select("user_id").distinct()
    return valid_requests(requests).join(users, "user_id", "left_semi")


def warm_users(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that get a collaborative list: the user has a rating."""
    reqs = read_table(spark, folder, "feed_requests")
    return warm_requests(reqs, load_valid_actions(spark, folder)).select("request_id", "user_id")


def orphan_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Rated article ids missing from the catalogue, with their action and
    user counts."""
    acts = load_valid_actions(spark, folder)
    ids = read_table(spark, folder, "news_articles").select("news_id").where(
        F.col("news_id").isNotNull()
    )
    return (
        acts.join(ids.distinct(), "news_id", "left_anti")
        .groupBy("news_id")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("user_id").alias("users"),
        )
    )


# Reference SQL (DuckDB dialect) for tests: what the jobs above compute.
VALID_ACTIONS_SQL = """
SELECT user_id, news_id, rating FROM action_log
WHERE user_id BETWEEN -2147483648 AND 2147483647
  AND news_id BETWEEN -2147483648 AND 2147483647 AND rating IS NOT NULL
"""

SEEN_ITEMS_SQL = f"SELECT DISTINCT user_id, news_id FROM ({VALID_ACTIONS_SQL})"

READ_ITEMS_SQL = f"SELECT DISTINCT user_id, news_id FROM ({VALID_ACTIONS_SQL}) WHERE rating > 0"

EXCLUDE_READ_SQL = f"""
SELECT news_id, title, tag, publish_time, source, content, pv FROM news_articles
WHERE news_id IS NOT NULL
  AND news_id NOT IN (SELECT news_id FROM ({VALID_ACTIONS_SQL}) WHERE user_id = 7 AND rating > 0)
"""

ORPHAN_ACTIONS_SQL = f"""
SELECT news_id, count(*) AS actions, count(DISTINCT user_id) AS users
FROM ({VALID_ACTIONS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM news_articles n WHERE n.news_id = a.news_id)
GROUP BY news_id
"""
