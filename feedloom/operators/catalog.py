"""The article catalogue: hot order, tag matching and per-tag rankings.

Tag matching is ``tag LIKE '%<t>%'``: a requested tag matches when it occurs in the article's
comma-joined tag string, ``%`` and ``_`` in it acting as wildcards. Matching
is done with an equi-join on substrings rather than a nested loop over
tags x articles, so it stays a hash/sort-merge join at any catalogue size:

* a literal tag (no wildcard) is its own join key, and every article row
  emits its distinct substrings of the lengths requested;
* a tag with wildcards joins on its longest literal piece (possibly ''),
  then the LIKE test runs on those candidates only;
* every row has the key '', so the few tags with that key are copied to
  counted parts of the catalogue, and no task gets all of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Catalogue rows that one part holds for tags that may match any row.
PART_ROWS = 100_000


def hot_order() -> list[Column]:
    """Hot order: pv desc, publish_time desc (as text), NULLs last in both,
    then news_id ascending."""
    return [
        F.col("pv").desc_nulls_last(),
        F.col("publish_time").desc_nulls_last(),
        F.col("news_id").asc(),
    ]


def catalogue(articles: DataFrame) -> DataFrame:
    """Catalogue rows that can be shown: a non-NULL ``news_id``.
    Repeated rows stay separate candidates."""
    return articles.where(F.col("news_id").isNotNull())


def like_pattern(tag: Column) -> Column:
    """LIKE pattern testing for ``tag`` as a substring; '%' and '_' stay
    wildcards, a backslash is literal."""
    return F.concat(F.lit("%"), F.replace(tag, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def has_wildcard(tag: Column) -> Column:
    return F.instr(tag, "%") + F.instr(tag, "_") > 0


def match_key(tag: Column) -> Column:
    """Join key of a requested tag: the tag itself when literal, else its
    longest literal piece between wildcards."""
    pieces = F.split(tag, "[%_]")
    longest = F.aggregate(
        pieces,
        F.lit(""),
        lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc),
    )
    return F.when(has_wildcard(tag), longest).otherwise(tag)


def _substring_of(text: Column, n: int):
    return lambda start: text.substr(start, F.lit(n))


def _substrings(text: Column, lengths: list[int]) -> Column:
    """Distinct substrings of ``text`` of the given lengths ('' for 0)."""
    parts = []
    for n in lengths:
        if n == 0:
            parts.append(F.array(F.lit("")))
            continue
        starts = F.when(
            F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)
        ).otherwise(F.array().cast("array<int>"))
        parts.append(F.transform(starts, _substring_of(text, n)))
    return F.array_distinct(F.flatten(F.array(*parts))) if parts else F.array().cast("array<string>")


def join_tags(tags: DataFrame, articles: DataFrame, exact: bool = False, part_rows: int = PART_ROWS) -> DataFrame:
    """Pair each distinct requested tag with every catalogue row it matches.

    ``tags`` has a column ``tag``; ``articles`` is the catalogue. Returns
    the article columns plus ``req_tag``. With ``exact`` an article matches
    when one of its comma-separated pieces equals the tag.
    """
    req = tags.select(F.col("tag").alias("req_tag")).distinct()
    if exact:
        pieces = articles.withColumn(
            "key", F.explode(F.array_distinct(F.split(F.col("tag"), ",")))
        )
        return pieces.join(req, pieces["key"] == req["req_tag"]).drop("key")

    req = req.withColumn("key", match_key(F.col("req_tag"))).withColumn(
        "wild", has_wildcard(F.col("req_tag"))
    )
    # The set of key lengths is bounded by the longest requested tag.
    lengths = sorted(
        r[0] for r in req.select(F.length("key").alias("n")).distinct().collect() if r[0] is not None
    )
    tagged = articles.where(F.col("tag").isNotNull())
    parts = max(1, math.ceil(tagged.count() / part_rows)) if 0 in lengths else 1
    any_row = F.col("key") == ""
    part = F.pmod(F.xxhash64(*articles.columns), F.lit(parts))
    keyed = tagged.withColumn("key", F.explode(_substrings(F.col("tag"), lengths)))
    keyed = keyed.withColumn("part", F.when(any_row, part).otherwise(0).cast("int"))
    req = req.withColumn("part", F.explode(F.sequence(F.lit(0), F.when(any_row, parts - 1).otherwise(0))))
    pairs = keyed.join(req, ["key", "part"])
    matched = pairs.where(~F.col("wild") | F.like(F.col("tag"), like_pattern(F.col("req_tag"))))
    return matched.drop("key", "part", "wild")


def rank_within(df: DataFrame, group: str, order: list[Column], depth: int, salts: int = 16) -> DataFrame:
    """First ``depth`` rows of each ``group`` in ``order`` with a 0-based
    ``rank``.

    Up to Spark's window-group-limit threshold a single window is used and
    Spark trims each group map-side before the shuffle. Deeper rankings trim
    in two phases: per (group, salt) first, so a hot group is spread over
    ``salts`` tasks, then per group.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if depth > threshold:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
        first = Window.partitionBy(F.col(group), F.col("__salt")).orderBy(*order)
        df = (
            df.withColumn("__salt", salt)
            .withColumn("__r", F.row_number().over(first))
            .where(F.col("__r") <= depth)
            .drop("__salt", "__r")
        )
    w = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn("rank", F.row_number().over(w) - 1)
        .where(F.col("rank") < depth)
    )


def rank_to_depths(df: DataFrame, group: str, order: list[Column], depths: DataFrame, salts: int = 16) -> DataFrame:
    """As :func:`rank_within`, each group down to its own depth: ``depths``
    has one row (``group``, depth) for each group wanted."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    first = Window.partitionBy(group, "__salt").orderBy(*order)
    trimmed = df.join(depths, group).withColumn("__salt", salt).withColumn("__r", F.row_number().over(first)).where("__r <= depth")
    w = Window.partitionBy(group).orderBy(*order)
    return trimmed.drop("__salt", "__r").withColumn("rank", F.row_number().over(w) - 1).where("rank < depth").drop("depth")
