"""Blending ordered lists into one feed.

merge(A, B) alternates A[0], B[0], A[1], B[1], ... while both last, then
appends the longer list's rest; duplicates are kept. A feed is the left fold
merge(...merge(merge(L0, L1), L2)..., Ln), so later lists weigh more: while
all lists last, Ln takes every second slot, L(n-1) every fourth, and so on.

The fold is computed without materialising lists. For element j of list i,
with B the total length of the lists before it, its place right after its
own merge is ``j + min(j + 1, B)``; each later merge with a list of length n
moves place p to ``p + min(p, n)``. So the final position needs only the
ordered list lengths of its request, which are small (one per list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Requests that one copy of a shared list serves; a list that more requests
# ask for is copied, so that no task writes out all of its feeds.
SHARERS = 1_000


def place_in_feed(pos: Column, before: Column, after: Column) -> Column:
    """Where place ``pos`` of a list ends up, from the total length of the
    lists before it and the lengths, in order, of those after it."""
    own = pos + F.least(pos + 1, before)
    return F.aggregate(after, own.cast("bigint"), lambda place, n: place + F.least(place, n)).cast("int")


def interleave_fold(lists: DataFrame) -> DataFrame:
    """(request_id, list_no, pos, news_id) -> (request_id, pos, news_id).

    ``list_no`` gives the merge order; ``pos`` is 0-based within a list.
    Empty lists simply have no rows. Output positions are 0-based and dense
    per request. Whole lists (request_id, before, after, items), whose places
    are settled, are only written out.
    """
    if "items" in lists.columns:
        rows = lists.select("request_id", "before", "after", F.posexplode("items").alias("at", "news_id"))
        return rows.select("request_id", place_in_feed(F.col("at"), F.col("before"), F.col("after")).alias("pos"), "news_id")
    by_request = Window.partitionBy("request_id")
    by_list = Window.partitionBy("request_id", "list_no")
    # One shuffle on request_id serves both windows.
    sized = (
        lists.repartition("request_id")
        .withColumn("n", F.count(F.lit(1)).over(by_list))
        .withColumn(
            "lens",
            F.array_sort(F.collect_set(F.struct("list_no", "n")).over(by_request)),
        )
    )
    before = F.aggregate(
        F.filter("lens", lambda x: x["list_no"] < F.col("list_no")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x["n"],
    )
    after = F.transform(F.filter("lens", lambda x: x["list_no"] > F.col("list_no")), lambda x: x["n"])
    return sized.select("request_id", place_in_feed(F.col("pos"), before, after).alias("pos"), "news_id")


def interleave_two(first: DataFrame, second: DataFrame) -> DataFrame:
    """merge(A, B) per request of two (request_id, pos, news_id) lists."""
    return interleave_fold(
        first.withColumn("list_no", F.lit(0)).unionByName(second.withColumn("list_no", F.lit(1)))
    )


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """Keep each news_id's first occurrence per request; renumber pos.
    ``feed`` has a row for each place, or whole feeds (request_id, feed)."""
    if "feed" in feed.columns:
        return feed.select("request_id", F.posexplode(F.array_distinct("feed")).alias("pos", "news_id"))
    first = feed.groupBy("request_id", "news_id").agg(F.min("pos").alias("pos"))
    w = Window.partitionBy("request_id").orderBy("pos")
    return first.select(
        "request_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "news_id"
    )
