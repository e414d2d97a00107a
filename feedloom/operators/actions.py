"""Rating-log hygiene and per-user histories.

A rating (action) is ``(user_id, news_id, rating)``; 0 means the article was
pushed but not opened. The log has no key: repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import parse_int, parse_item_key
from feedloom.schemas import INT32_MAX, INT32_MIN


def int32_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Rows whose id columns all fit a 32-bit signed integer (the model's id
    type). NULL ids fail the test."""
    cond = F.lit(True)
    for c in id_cols or ("user_id", "news_id"):
        cond = cond & F.col(c).between(INT32_MIN, INT32_MAX)
    return df.where(cond)


def valid_actions(log: DataFrame) -> DataFrame:
    """Ratings usable by every list: user, article and rating present
    and both ids within 32-bit range. Repeated rows are kept."""
    return int32_ids(
        log.select("user_id", "news_id", "rating").where(F.col("rating").isNotNull()),
        "user_id",
        "news_id",
    )


def seen_items(actions: DataFrame) -> DataFrame:
    """Distinct (user_id, news_id) with any action, rating 0 included."""
    return actions.select("user_id", "news_id").distinct()


def read_items(actions: DataFrame) -> DataFrame:
    """Distinct (user_id, news_id) rated above 0 at least once."""
    return actions.where(F.col("rating") > 0).select("user_id", "news_id").distinct()


def normalize_raw_actions(raw: DataFrame) -> DataFrame:
    """Map a raw relational ratings table by column position to actions.

    Column 0 is the user id as text, column 1 the article id as text with one
    trailing character to drop, column 2 the rating. Rows whose ids do not
    parse are dropped; the rating is copied as it is.
    """
    c0, c1, c2 = raw.columns[:3]
    return raw.select(
        parse_int(F.col(c0)).alias("user_id"),
        parse_item_key(F.col(c1)).alias("news_id"),
        F.col(c2).cast("double").alias("rating"),
    ).where(F.col("user_id").isNotNull() & F.col("news_id").isNotNull())
