"""Scoring (user, article) pairs from factor tables, and error measures.

A factor table has ``id BIGINT`` and ``features ARRAY<numeric>`` (the shape
of an MLlib ALS model's ``userFactors`` / ``itemFactors``). Keeping scoring
separate from training lets any model -- trained or fixed -- feed the
list builders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dot(a, b):
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``prediction`` = user factors . item factors; NaN when the user
    or the article has no factors. Pair rows (repeats too) are kept."""
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("__uf"))
    itf = item_factors.select(F.col("id").alias("news_id"), F.col("features").alias("__if"))
    joined = pairs.join(uf, "user_id", "left").join(itf, "news_id", "left")
    pred = F.when(
        F.col("__uf").isNull() | F.col("__if").isNull(), F.lit(float("nan"))
    ).otherwise(dot(F.col("__uf"), F.col("__if")))
    return joined.withColumn("prediction", pred).drop("__uf", "__if")


def drop_unscored(scored: DataFrame) -> DataFrame:
    """Rows whose prediction is neither NULL nor NaN."""
    p = F.col("prediction")
    return scored.where(p.isNotNull() & ~F.isnan(p))


def rmse(scored: DataFrame) -> DataFrame:
    """One row: ``rows`` scorable and ``rmse`` over them (NULL when none)."""
    s = drop_unscored(scored)
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    )


def top_by_prediction(pool: DataFrame, k: int = 1000) -> DataFrame:
    """The first ``k`` rows by prediction desc, news_id asc, with 0-based
    ``pos``. A bounded top-k: each task keeps k rows, one merge of k rows."""
    from pyspark.sql import Window

    top = drop_unscored(pool).orderBy(F.desc("prediction"), F.asc("news_id")).limit(k)
    w = Window.orderBy(F.desc("prediction"), F.asc("news_id"))
    return top.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
