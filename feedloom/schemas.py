"""Fixed schemas at the boundaries, with the posted field names.

Records are posted with the field names of the posting API (``userId``,
``newsId``, ``publishTime``, ``from`` ...). Inside the library the columns are
snake case; ``from`` is a keyword, so it becomes ``source``.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Rating record as posted and stored in the rating log.
POSTED_ACTION = StructType(
    [
        StructField("userId", LongType()),
        StructField("newsId", LongType()),
        StructField("rating", DoubleType()),
    ]
)

# Article record as posted and stored in the catalogue folder.
POSTED_ARTICLE = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("tag", StringType()),
        StructField("publishTime", StringType()),
        StructField("from", StringType()),
        StructField("content", StringType()),
        StructField("pv", LongType()),
    ]
)

ACTION_COLUMNS = ["user_id", "news_id", "rating"]
ARTICLE_COLUMNS = ["news_id", "title", "tag", "publish_time", "source", "content", "pv"]

# posted field -> library column
ACTION_RENAMES = {"userId": "user_id", "newsId": "news_id", "rating": "rating"}
ARTICLE_RENAMES = {
    "id": "news_id",
    "title": "title",
    "tag": "tag",
    "publishTime": "publish_time",
    "from": "source",
    "content": "content",
    "pv": "pv",
}

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
