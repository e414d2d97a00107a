"""Readers' lists as cuts of rankings that many readers share.

The list of a reader is a ranking (of one tag's articles, or of the scored
pool) without the articles the reader knows. Written out, such lists differ
little and take the space of readers times list length. So only what differs
is kept for each reader: the ranks to skip. The ids stay in the ranking, of
which a reader needs the first k + (ranks skipped) rows. Rankings are packed
into arrays of doubling length, and each list takes the shortest one that
holds all of it. The lists themselves appear in the last step, whose rows are
not shuffled any more.

Lists cut from one ranking are written next to each other. Repeated ids then
fall within the reach of the compression of written tables, which otherwise
take many times the space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators import interleave
from feedloom.session import saved

# Packed rankings of so many items in all are copied to every task.
COPIED_ITEMS = 2_000_000
# Lists that skip more than so many times their length get an own ranking.
OWN_FROM = 3
# Lists in this order give feed rows that repeat those before them.
LIKE_PLACES = ("ranking", "before", "after", "request_id")


def cut_lists(wanted: DataFrame, ranked: DataFrame, hidden: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """How the first ``k`` items of each wanted list are cut from its ranking:
    cuts (user_id, list, ranking, n, length, skipped) and their rankings
    (ranking, rank, item).

    wanted: user_id, list
    ranked: list, rank (0-based, dense), item; at least as deep as needed
    hidden: user_id, list, rank; what the reader is not to see

    A reader who knows most of a long ranking gets a short one of their own.
    """
    lengths = ranked.groupBy("list").agg(F.count(F.lit(1)).alias("rows"))
    skipped = hidden.groupBy("user_id", "list").agg(F.sort_array(F.collect_list(F.col("rank").cast("int"))).alias("skipped"))
    lists = wanted.join(lengths, "list").join(skipped, ["user_id", "list"], "left")
    # Rank r of the i-th skipped item has r - i items of the list before it.
    near = F.filter(F.coalesce("skipped", F.array().cast("array<int>")), lambda rank, i: rank - i < k)
    lists = lists.select("user_id", "list", "rows", near.alias("skipped"))
    n = F.least(F.lit(k), F.col("rows") - F.size("skipped")).cast("int")
    lists = saved(lists.select("user_id", "list", n.alias("n"), "skipped").where("n > 0"), "cut-lists")

    deep = F.size("skipped") > OWN_FROM * k
    own_name = F.concat_ws(" ", "user_id", "list")
    own = lists.where(deep).select("list", own_name.alias("ranking"), F.posexplode(_kept_ranks()).alias("pos", "rank"))
    own = own.join(ranked, ["list", "rank"]).select("ranking", F.col("pos").alias("rank"), "item")
    # Rankings are asked for by lengths k, 2 k, 4 k, ...
    doubled = F.when(deep, 0).otherwise(F.greatest(F.lit(0), F.ceil(F.log2((F.col("n") + F.size("skipped")) / F.lit(k)))))
    cuts = lists.select(
        "user_id",
        "list",
        F.when(deep, F.concat(F.lit("own "), own_name)).otherwise(F.concat(F.lit("all "), "list")).alias("ranking"),
        "n",
        (k * F.pow(F.lit(2), doubled)).cast("bigint").alias("length"),
        F.when(deep, F.array().cast("array<int>")).otherwise(F.col("skipped")).alias("skipped"),
    )
    shared = ranked.select(F.concat(F.lit("all "), "list").alias("ranking"), "rank", "item").where(F.col("rank") < 2 * (OWN_FROM + 1) * k)
    return cuts, shared.unionByName(saved(own.withColumn("ranking", F.concat(F.lit("own "), "ranking")), "own-rankings"))


def _kept_ranks() -> Column:
    """The first ranks of a list's ranking that are not skipped."""
    return F.array_except(F.sequence(F.lit(0), F.col("n") + F.size("skipped") - 1), F.col("skipped"))


def hand_out(wanted: DataFrame, cuts: DataFrame, ranked: DataFrame) -> DataFrame:
    """``wanted`` (a column to deal rows by, ranking, n, length, skipped, ...) with
    the ``items`` of each list in order; an empty array where n is null.

    ``cuts`` tells which lengths of the rankings ``ranked`` are asked for.
    Small rankings are copied to every task, and the rows of ``wanted`` stay
    where they are. Large ones meet them by a shuffle of both, with one copy
    of a ranking for every so many requests.
    """
    packed = ranked.join(cuts.select("ranking", "length").distinct(), "ranking").where("rank < length")
    packed = packed.groupBy("ranking", "length").agg(F.sort_array(F.collect_list(F.struct("rank", "item")))["item"].alias("all"))
    packed, seen = saved(packed, "packed-rankings", [F.sum(F.size("all")).alias("items")])
    key = ["ranking", "length"]
    if (seen["items"] or 0) <= COPIED_ITEMS:
        rows = wanted.join(F.broadcast(packed), key, "left")
    else:
        asked = wanted.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / interleave.SHARERS).cast("int").alias("parts"))
        copies = packed.join(asked, key).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        rows = wanted.join(asked, key, "left").withColumn("part", F.pmod(F.xxhash64(wanted.columns[0]), F.col("parts")).cast("int"))
        rows = rows.drop("parts").join(copies, [*key, "part"], "left")
    cut = F.when(F.size("skipped") == 0, F.slice("all", F.lit(1), F.col("n"))).otherwise(F.transform(_kept_ranks(), lambda rank: F.get("all", rank)))
    items = F.when(F.col("all").isNotNull(), cut)
    empty = F.array().cast(packed.schema["all"].dataType)
    return rows.select(*[c for c in wanted.columns if c not in ("ranking", "length", "skipped", "n")], F.coalesce(items, empty).alias("items"))


def side_by_side(wanted: DataFrame, *order: str) -> DataFrame:
    """``wanted`` written in ``order``, so that like lists follow each other.
    A list that many ask for is many tasks' work. The number of parts is set,
    as few rows here become many later."""
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(wanted.repartitionByRange(parts, *order).sortWithinPartitions(*order), "wanted-lists")


def with_places(wanted: DataFrame) -> DataFrame:
    """``wanted`` (request_id, asked, list_no, n, ...) with what decides where
    a list stands in the feed: the total length ``before`` it, and the lengths
    ``after`` it in order. Rows of a request lie together afterwards, next to
    requests that asked for the same: ``asked`` is one value per request."""
    wanted = wanted.repartitionByRange("asked", "request_id")
    request = Window.partitionBy("asked", "request_id").orderBy("list_no")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    before = F.sum(n).over(request.rowsBetween(Window.unboundedPreceding, -1))
    after = F.collect_list(n).over(request.rowsBetween(1, Window.unboundedFollowing))
    return wanted.select("*", F.coalesce(before, F.lit(0)).alias("before"), F.filter(after, lambda n: n > 0).alias("after"))


def _merged(a: Column, b: Column) -> Column:
    """Elements of both arrays in turn, then the rest of the longer one."""
    both = F.least(F.size(a), F.size(b))
    rest = lambda x: F.slice(x, both + 1, F.size(x))
    return F.concat(F.flatten(F.zip_with(F.slice(a, F.lit(1), both), F.slice(b, F.lit(1), both), lambda x, y: F.array(x, y))), rest(a), rest(b))


def whole_feeds(lists: DataFrame) -> DataFrame:
    """(request_id, feed): one row for each request with its lists (asked,
    list_no, items) merged in order. Lists that lie together by request stay
    there."""
    request = Window.partitionBy("asked", "request_id").orderBy("list_no")
    every = request.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = lists.select("request_id", F.row_number().over(request).alias("row"), F.collect_list("items").over(every).alias("lists")).where("row = 1")
    feed = F.aggregate(F.slice("lists", F.lit(2), F.size("lists")), F.get("lists", F.lit(0)), _merged)
    return first.select("request_id", feed.alias("feed"))
