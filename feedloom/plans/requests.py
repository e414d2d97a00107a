"""Jobs over the feed request log: parse GET and POST requests, set invalid
ones aside, and split each request's tag string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.requests import parse_get, parse_post
from feedloom.sources.tables import read_table


def request_log(requests: DataFrame) -> DataFrame:
    """Every logged request as (request_id, method, user_id, tags, valid,
    reason); GET rows parse the URL, POST rows the JSON body."""
    cols = ["request_id", "method", "user_id", "tags", "valid", "reason"]
    base = requests.select("request_id", "method", "url", "body")
    gets = parse_get(base.where(F.col("method") == "GET"))
    posts = parse_post(base.where(F.col("method") == "POST"))
    other = base.where(~F.col("method").isin("GET", "POST") | F.col("method").isNull()).select(
        "request_id",
        "method",
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("tags"),
        F.lit(False).alias("valid"),
        F.lit("bad_method").alias("reason"),
    )
    return gets.select(cols).unionByName(posts.select(cols)).unionByName(other)


def valid_requests(requests: DataFrame) -> DataFrame:
    """(request_id, user_id, tags) of the requests that parse."""
    return request_log(requests).where("valid").select("request_id", "user_id", "tags")


def split_request_tags(valid: DataFrame) -> DataFrame:
    """One row per request and distinct tag, in order of first occurrence.

    Tags are split at ',' without trimming; '' pieces stay; list_no is the
    0-based order of first occurrence. Other columns than ``tags`` stay.
    """
    return valid.select(
        *[c for c in valid.columns if c != "tags"],
        F.posexplode(F.array_distinct(F.split(F.col("tags"), ","))).alias("list_no", "tag"),
    ).withColumn("list_no", F.col("list_no").cast("int"))


# ---- jobs of (spark, folder) -------------------------------------------------


def parse_url_requests(spark: SparkSession, folder: str) -> DataFrame:
    """User id and tags of every logged GET request."""
    req = read_table(spark, folder, "feed_requests").where(F.col("method") == "GET")
    return request_log(req).select("request_id", "user_id", "tags", "valid")


def parse_json_requests(spark: SparkSession, folder: str) -> DataFrame:
    """User id and tags of every logged POST request."""
    req = read_table(spark, folder, "feed_requests").where(F.col("method") == "POST")
    return request_log(req).select("request_id", "user_id", "tags", "valid")


def parse_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole request log as one table, invalid rows marked with a reason."""
    return request_log(read_table(spark, folder, "feed_requests"))


def split_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request's ordered distinct tags."""
    valid = valid_requests(read_table(spark, folder, "feed_requests"))
    return split_request_tags(valid).select("request_id", "list_no", "tag")
