"""Per-request article lists and blended feeds.

Every list has rows ``(request_id, list_no, pos, news_id)`` with 0-based
positions, so the blender needs no knowledge of where a list came from:
tag lists carry their tag's ``list_no``; the collaborative list comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.actions import read_items as read_pairs
from feedloom.operators.actions import seen_items as seen_pairs
from feedloom.operators.actions import valid_actions
from feedloom.operators.catalog import catalogue, join_tags as match_tags
from feedloom.operators.cf import pooled_list_lengths
from feedloom.operators.interleave import dedupe_feed, interleave_fold as fold_lists
from feedloom.operators.shared_lists import LIKE_PLACES, cut_lists, hand_out, side_by_side, with_places
from feedloom.operators.tag_index import TagIndex
from feedloom.plans.catalog import requested_tags, top_per_tag_lists
from feedloom.plans.requests import split_request_tags, valid_requests
from feedloom.session import saved
from feedloom.sources.tables import read_table

# list_no of the collaborative list: after every tag list.
CF_LIST_NO = 1 << 30


def tag_lists_for(
    requests: DataFrame, articles: DataFrame, actions: DataFrame, k: int = 500, exact: bool = False
) -> DataFrame:
    """Per valid request and tag: the first ``k`` matching catalogue rows in
    hot order whose news_id the user has not read (rating > 0)."""
    lists = whole_tag_lists(requests, articles, actions, k, exact)
    return lists.select("request_id", "list_no", F.posexplode("items").alias("pos", "news_id"))


def whole_tag_lists(
    requests: DataFrame, articles: DataFrame, actions: DataFrame, k: int = 500, exact: bool = False
) -> DataFrame:
    """(request_id, list_no, tag, items): the lists of :func:`tag_lists_for`
    as arrays, empty ones included."""
    # Parsed once: several branches below read the request tags.
    rt = saved(requested_tags(requests), "requested-tags")
    cuts, ranked = cut_tag_lists(rt, articles, actions, k, exact)
    wanted = rt.withColumnRenamed("tag", "list").join(cuts, ["user_id", "list"], "left")
    wanted = side_by_side(wanted, "list", "user_id", "request_id").select("request_id", "list_no", "list", "ranking", "n", "length", "skipped")
    return hand_out(wanted, cuts, ranked).select("request_id", "list_no", F.col("list").alias("tag"), "items")


def read_matches(rt: DataFrame, articles: DataFrame, read: DataFrame, exact: bool = False) -> DataFrame:
    """(user_id, req_tag, hidden): for every distinct user and tag of ``rt``,
    how many matching catalogue rows the user has read.

    Only articles that these users have read are matched, not the catalogue.
    """
    wanted = rt.select("user_id", F.col("tag").alias("req_tag")).distinct()
    known = catalogue(articles).select("news_id", "tag").join(read.select("news_id").distinct(), "news_id", "left_semi")
    rows = match_tags(rt, known, exact).groupBy("req_tag", "news_id").agg(F.count(F.lit(1)).alias("n"))
    hidden = wanted.join(read, "user_id").join(rows, ["req_tag", "news_id"]).groupBy("user_id", "req_tag").agg(F.sum("n").alias("hidden"))
    return wanted.join(hidden, ["user_id", "req_tag"], "left").fillna(0, ["hidden"])


def cut_tag_lists(
    rt: DataFrame, articles: DataFrame, actions: DataFrame, k: int = 500, exact: bool = False, index: TagIndex | None = None
) -> tuple[DataFrame, DataFrame]:
    """The tag lists of every distinct user and tag of ``rt`` as cuts of
    shared rankings (see ``cut_lists``), a list being named after its tag.

    Each tag is ranked once for all users. A user needs ranks of a tag below
    k + h, h being the matching catalogue rows they have read. So a tag is
    ranked only as deep as its own readers need. With ``index``, rankings are
    taken from there and kept there.
    """
    read = saved(read_pairs(actions).join(rt.select("user_id").distinct(), "user_id", "left_semi"), "read")
    needs = read_matches(rt, articles, read, exact)
    needs = saved(needs.select("user_id", F.col("req_tag").alias("list"), (F.lit(k) + F.col("hidden")).alias("depth")), "list-depths")
    index = index or TagIndex(articles, k, exact)
    ranked = index.ranks(needs.groupBy(F.col("list").alias("req_tag")).agg(F.max("depth").alias("depth")))
    ranked = ranked.select(F.col("req_tag").alias("list"), "rank", F.col("news_id").alias("item"))
    known = needs.where(F.col("depth") > k).join(read, "user_id").withColumnRenamed("news_id", "item")
    hidden = known.join(ranked, ["list", "item"]).where("rank < depth").select("user_id", "list", "rank")
    return cut_lists(needs.select("user_id", "list"), ranked, hidden, k)


def user_tag_lists(
    rt: DataFrame, articles: DataFrame, actions: DataFrame, k: int = 500, exact: bool = False, index: TagIndex | None = None
) -> DataFrame:
    """(user_id, tag, pos, news_id): the tag list of every distinct user and
    tag of ``rt``, whichever requests ask for it."""
    cuts, ranked = cut_tag_lists(rt, articles, actions, k, exact, index)
    return hand_out(cuts, cuts, ranked).select("user_id", F.col("list").alias("tag"), F.posexplode("items").alias("pos", "news_id"))


def tag_list_lengths(rt: DataFrame, articles: DataFrame, actions: DataFrame, k: int = 500, exact: bool = False) -> DataFrame:
    """(user_id, tag, n): the lengths of :func:`user_tag_lists`, from counts
    of matches alone; tags that match nothing have length 0."""
    read = read_pairs(actions).join(rt.select("user_id").distinct(), "user_id", "left_semi")
    matches = match_tags(rt, catalogue(articles).select("news_id", "tag"), exact).groupBy("req_tag").agg(F.count(F.lit(1)).alias("matches"))
    left = F.coalesce("matches", F.lit(0)) - F.col("hidden")
    lengths = read_matches(rt, articles, read, exact).join(matches, "req_tag", "left")
    return lengths.select("user_id", F.col("req_tag").alias("tag"), F.least(left, F.lit(k)).alias("n"))


def top_tag_lists_for(requests: DataFrame, articles: DataFrame, k: int = 500) -> DataFrame:
    """Per valid request and tag, the tag's top-``k`` list with no exclusion."""
    rt = requested_tags(requests)
    tops = top_per_tag_lists(rt, articles, k)
    return rt.join(tops, rt["tag"] == tops["req_tag"]).select("request_id", "list_no", "pos", "news_id")


def whole_top_lists(requests: DataFrame, articles: DataFrame, k: int = 500, first: int | None = None) -> DataFrame:
    """(request_id, asked, list_no, before, after, items): the lists of
    :func:`top_tag_lists_for` as arrays with what decides their places in a
    feed; of each request's ``first`` tags only, if given."""
    rt = saved(split_request_tags(valid_requests(requests).withColumn("asked", F.col("tags"))), "requested-tags")
    tops = saved(top_per_tag_lists(rt, articles, k), "top-lists")
    ranked = tops.select(F.col("req_tag").alias("ranking"), F.col("pos").alias("rank"), F.col("news_id").alias("item"))
    cuts = ranked.groupBy("ranking").agg(F.count(F.lit(1)).cast("int").alias("n"))
    cuts = cuts.select("ranking", "n", F.lit(k).cast("bigint").alias("length"), F.array().cast("array<int>").alias("skipped"))
    wanted = rt.select("request_id", "asked", "list_no", F.col("tag").alias("ranking")).where(F.lit(True) if first is None else F.col("list_no") < first)
    wanted = side_by_side(with_places(wanted.join(cuts, "ranking", "left")), *LIKE_PLACES)
    return hand_out(wanted, cuts, ranked)


def lists_by_tag_for(requests: DataFrame, tag_lists: DataFrame) -> DataFrame:
    """One row per valid request and tag with the ordered list of ids; a tag
    without matches keeps its row with an empty array. ``tag_lists`` has a row
    for each id, or whole lists (:func:`whole_tag_lists`), which stay as they
    are."""
    if "items" in tag_lists.columns:
        return tag_lists.select("request_id", "list_no", "tag", "items")
    rt = requested_tags(requests)
    collected = tag_lists.groupBy("request_id", "list_no").agg(
        F.array_sort(F.collect_list(F.struct("pos", "news_id"))).alias("items")
    )
    return rt.join(collected, ["request_id", "list_no"], "left").select(
        "request_id",
        "list_no",
        "tag",
        F.coalesce(
            F.transform("items", lambda x: x["news_id"]), F.array().cast("array<bigint>")
        ).alias("items"),
    )


def blend(tag_lists: DataFrame, cf_list: DataFrame | None) -> DataFrame:
    """Fold the tag lists in list_no order, then the collaborative list."""
    lists = tag_lists.select("request_id", "list_no", "pos", "news_id")
    if cf_list is not None:
        lists = lists.unionByName(
            cf_list.select("request_id", F.lit(CF_LIST_NO).alias("list_no"), "pos", "news_id")
        )
    return fold_lists(lists)


def candidate_counts_for(
    requests: DataFrame, articles: DataFrame, actions: DataFrame, pool: DataFrame, tag_k: int = 500, cf_k: int = 1000
) -> DataFrame:
    """Per valid request: how many candidates its pooled collaborative list
    and all its tag lists hold. No list is built: lengths follow from counts."""
    from feedloom.plans.requests import split_request_tags, valid_requests

    reqs = saved(valid_requests(requests), "valid-requests")
    rt = split_request_tags(reqs)
    tags = rt.join(tag_list_lengths(rt, articles, actions, tag_k), ["user_id", "tag"]).groupBy("request_id").agg(F.sum("n").alias("tag"))
    cf = pooled_list_lengths(reqs.select("user_id").distinct(), pool, seen_pairs(actions), cf_k).withColumnRenamed("n", "cf")
    both = reqs.select("request_id", "user_id").join(cf, "user_id", "left").join(tags, "request_id", "left")
    found = F.explode(F.create_map(F.lit("cf"), F.coalesce("cf", F.lit(0)), F.lit("tag"), F.coalesce("tag", F.lit(0))))
    return both.select("request_id", found.alias("strategy", "candidates"))


def encode_feeds_for(requests: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """The JSON response body ``{"<key>":[...]}`` per valid request, empty
    feeds included. ``feed`` has a row for each place, or whole feeds
    (request_id, feed) of all valid requests."""
    from feedloom.plans.requests import valid_requests

    if "feed" in feed.columns:
        ids = F.array_join(F.col("feed").cast("array<string>"), ",")
        return feed.select("request_id", F.concat(F.lit(f'{{"{key}":['), ids, F.lit("]}")).alias("body"))

    reqs = valid_requests(requests).select("request_id")
    ids = feed.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "news_id"))).alias("items")
    )
    joined = reqs.join(ids, "request_id", "left")
    ids_text = F.array_join(
        F.transform(
            F.coalesce(F.col("items"), F.array().cast("array<struct<pos:int,news_id:bigint>>")),
            lambda x: x["news_id"].cast("string"),
        ),
        ",",
    )
    return joined.select("request_id", F.concat(F.lit(f'{{"{key}":['), ids_text, F.lit("]}")).alias("body"))


# ---- jobs of (spark, folder) -------------------------------------------------


def _inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "feed_requests"),
        read_table(spark, folder, "news_articles"),
        valid_actions(read_table(spark, folder, "action_log")),
    )


def tag_lists(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """Per request and tag, the hottest matching articles the user has not read."""
    reqs, arts, acts = _inputs(spark, folder)
    return tag_lists_for(reqs, arts, acts, k)


def tag_lists_exact(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """As tag_lists, matching whole comma-separated tags only."""
    reqs, arts, acts = _inputs(spark, folder)
    return tag_lists_for(reqs, arts, acts, k, exact=True)


def lists_by_tag(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """Each request's tag lists as ordered arrays, one row per requested tag."""
    reqs, arts, acts = _inputs(spark, folder)
    return lists_by_tag_for(reqs, whole_tag_lists(reqs, arts, acts, k))


def interleave_two(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """merge(A, B) of each request's first two tags' top lists."""
    reqs = read_table(spark, folder, "feed_requests")
    return fold_lists(whole_top_lists(reqs, read_table(spark, folder, "news_articles"), k, first=2))


def interleave_fold(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """Left-fold merge of each request's tag top lists in list_no order."""
    reqs = read_table(spark, folder, "feed_requests")
    return fold_lists(whole_top_lists(reqs, read_table(spark, folder, "news_articles"), k))
