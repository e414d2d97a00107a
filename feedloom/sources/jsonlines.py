"""JSON-lines logs: the rating log and the article catalogue.

Records keep the posted field names on disk (``userId``, ``newsId``,
``publishTime``, ``from`` ...) and are read back with fixed schemas, never
inferred. Appends only add files; nothing earlier is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.schemas import ACTION_RENAMES, ARTICLE_RENAMES, POSTED_ACTION, POSTED_ARTICLE

CORRUPT = "_corrupt_record"


def _read(spark: SparkSession, path: str, schema: StructType, renames: dict, keep_corrupt: bool) -> DataFrame:
    if keep_corrupt:
        schema = StructType(schema.fields + [StructField(CORRUPT, StringType())])
    df = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in renames.items()]
    if keep_corrupt:
        cols.append(F.col(CORRUPT))
    return df.select(*cols)


def read_actions(spark: SparkSession, path: str, keep_corrupt: bool = True) -> DataFrame:
    """The rating log as (user_id, news_id, rating[, _corrupt_record]).
    Lines that do not parse keep their text in ``_corrupt_record``."""
    return _read(spark, path, POSTED_ACTION, ACTION_RENAMES, keep_corrupt)


def read_articles(spark: SparkSession, path: str, keep_corrupt: bool = False) -> DataFrame:
    """The catalogue as (news_id, title, tag, publish_time, source, content, pv)."""
    return _read(spark, path, POSTED_ARTICLE, ARTICLE_RENAMES, keep_corrupt)


def _posted(df: DataFrame, renames: dict) -> DataFrame:
    return df.select(*[F.col(dst).alias(src) for src, dst in renames.items()])


def append_actions(actions: DataFrame, path: str) -> None:
    """Append (user_id, news_id, rating) rows as ``{"userId", "newsId",
    "rating"}`` lines; a NULL value leaves its key out."""
    _posted(actions, ACTION_RENAMES).write.mode("append").json(path)


def append_articles(articles: DataFrame, path: str) -> None:
    """Append catalogue rows with the posted field names."""
    _posted(articles, ARTICLE_RENAMES).write.mode("append").json(path)
