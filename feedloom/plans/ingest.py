"""Ingest jobs: corpus folders -> catalogue, relational ratings -> rating
log, posted payloads -> rating log.

A corpus file becomes an article when it decodes to non-empty text after
flattening; its title is the file name before the first dot, its publisher
the folder above it, and its tags, page views and date come from a supplied
metadata table. Articles are numbered after all folders are combined, so
ids never collide across folders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.charset import transcode
from feedloom.functions.records import admission, admitted_records, decode_posts, stored_records
from feedloom.functions.text import parse_int
from feedloom.functions.text import flatten_lines as flatten, format_tags as join_tags, parse_item_key as item_key, title_from_path as title_of
from feedloom.operators.actions import int32_ids, normalize_raw_actions, valid_actions
from feedloom.operators.ordering import dense_positions
from feedloom.schemas import INT32_MAX, INT32_MIN
from feedloom.session import run_dir, saved
from feedloom.sources.corpus import publisher
from feedloom.sources.jsonlines import append_actions as append_action_lines
from feedloom.sources.jsonlines import append_articles as append_article_lines
from feedloom.sources.jsonlines import read_actions, read_articles
from feedloom.sources.tables import read_table

log = logging.getLogger(__name__)


def decoded_files(files: DataFrame) -> DataFrame:
    """(path, encoding, text, content) where content is the flattened text."""
    return transcode(files.select("path", "content")).withColumn("flat", flatten(F.col("text")))


def kept_files(files: DataFrame) -> DataFrame:
    """(path, content) of files that decode to non-empty flattened text."""
    d = decoded_files(files)
    return d.where(F.col("encoding").isNotNull() & (F.length("flat") > 0)).select(
        "path", F.col("flat").alias("content")
    )


def number_files(kept: DataFrame, start_id: int = 0) -> DataFrame:
    """(path, news_id): consecutive ids from ``start_id`` in path order --
    the same assignment on every rerun."""
    return dense_positions(kept.select("path"), [F.col("path")], "news_id", start_id)


def assemble(kept: DataFrame, meta: DataFrame) -> DataFrame:
    """Catalogue records of kept files: one per distinct matching metadata
    row, or one with NULL tag, pv and publish_time when none matches."""
    m = meta.select("path", "tags", "pv", "publish_time").distinct()
    return kept.join(m, "path", "left").select(
        "path",
        title_of(F.col("path")).alias("title"),
        "content",
        join_tags(F.col("tags")).alias("tag"),
        "pv",
        "publish_time",
        publisher("path").alias("source"),
    )


def load_corpus(files: DataFrame, meta: DataFrame, catalogue_dir: str, start_id: int = 0) -> DataFrame:
    """Decode, flatten, skip, attach metadata, number from ``start_id`` and
    append to the catalogue folder as JSON lines. Returns the per-publisher
    counts of articles loaded, taken from the numbered table that was
    appended, and logs them."""
    records = assemble(kept_files(files), meta)
    numbered = saved(
        dense_positions(records, [F.col("path"), F.col("tag"), F.col("pv"), F.col("publish_time")], "news_id", start_id), "numbered-articles"
    )
    append_article_lines(
        numbered.select("news_id", "title", "tag", "publish_time", "source", "content", "pv"), catalogue_dir
    )
    loaded = saved(numbered.groupBy("source").agg(F.count(F.lit(1)).alias("loaded")), "loaded-articles")
    for row in loaded.toLocalIterator():
        log.info("%s: %d articles loaded", row["source"], row["loaded"])
    return loaded


def load_raw_actions(raw: DataFrame, log_dir: str) -> int:
    """Parse a raw ratings table by column position, drop unusable rows and
    append the rest to the rating log. Returns the number appended."""
    return append_counted(int32_ids(normalize_raw_actions(raw), "user_id", "news_id"), log_dir)


def append_counted(rows: DataFrame, log_dir: str) -> int:
    """Append ratings to the rating log; returns and logs their number."""
    seen = Observation()
    append_action_lines(rows.observe(seen, F.count(F.lit(1)).alias("n")), log_dir)
    log.info("%d ratings appended", seen.get["n"])
    return seen.get["n"]


# ---- jobs of (spark, folder) -------------------------------------------------


def _files(spark, folder):
    return read_table(spark, folder, "news_files")


def title_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw file's title: its name before the first dot."""
    return _files(spark, folder).select("path", title_of(F.col("path")).alias("title"))


def transcode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw file's detected encoding and decoded text."""
    return transcode(_files(spark, folder).select("path", "content"))


def flatten_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text with line breaks and edge white space removed."""
    d = decoded_files(_files(spark, folder))
    return d.where(F.col("encoding").isNotNull()).select("path", F.col("flat").alias("content"))


def drop_undecodable(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of files that decode to non-empty text."""
    return kept_files(_files(spark, folder)).select("path")


def assign_item_ids(spark: SparkSession, folder: str, start_id: int = 0) -> DataFrame:
    """Consecutive article ids for the kept files of all folders."""
    return number_files(kept_files(_files(spark, folder)), start_id)


def format_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each metadata row's tag list as the catalogue's tag string."""
    meta = read_table(spark, folder, "file_meta")
    return meta.select("path", join_tags(F.col("tags")).alias("tag"))


def assemble_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records of kept files with their supplied metadata."""
    return assemble(kept_files(_files(spark, folder)), read_table(spark, folder, "file_meta"))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per-publisher batches combined into one catalogue."""
    return assemble_articles(spark, folder)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher folder: files read, articles loaded, files skipped."""
    files = _files(spark, folder).select("path", "content")
    kept = kept_files(files).select("path", F.lit(1).alias("kept"))
    return (
        files.select("path")
        .join(kept, "path", "left")
        .groupBy(publisher("path").alias("source"))
        .agg(F.count(F.lit(1)).alias("files"), F.count("kept").alias("loaded"))
        .withColumn("skipped", F.col("files") - F.col("loaded"))
    )


def load_articles(spark: SparkSession, folder: str, start_id: int = 0) -> DataFrame:
    """Corpus folders plus metadata -> numbered records appended to a new
    catalogue folder; returns the catalogue read back."""
    out = run_dir(spark, "catalogue")
    load_corpus(_files(spark, folder), read_table(spark, folder, "file_meta"), out, start_id)
    return read_articles(spark, out)


def normalize_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw relational rating rows mapped by position to typed actions."""
    return normalize_raw_actions(read_table(spark, folder, "db_actions"))


def filter_int32_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized actions whose ids fit 32 bits."""
    return int32_ids(normalize_actions(spark, folder), "user_id", "news_id")


def parse_item_key(spark: SparkSession, folder: str) -> DataFrame:
    """The raw article reference and the id it parses to."""
    raw = read_table(spark, folder, "db_actions")
    return raw.select("news_ref", item_key(F.col("news_ref")).alias("news_id"))


def load_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ratings table appended to a new rating log; returns the log
    read back."""
    out = run_dir(spark, "rating-log")
    load_raw_actions(read_table(spark, folder, "db_actions"), out)
    return read_actions(spark, out, keep_corrupt=False)


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Posted payloads parsed into records, corrupt ones marked."""
    return decode_posts(read_table(spark, folder, "action_posts"))


def admit_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rating receiver stores each posted payload."""
    return admission(read_table(spark, folder, "action_posts"))


def append_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posted records appended to a new rating log; read back."""
    out = run_dir(spark, "rating-log")
    recs = stored_records(read_table(spark, folder, "action_posts")).select(
        F.col("userId").alias("user_id"), F.col("newsId").alias("news_id"), "rating"
    )
    append_counted(recs, out)
    return read_actions(spark, out, keep_corrupt=False)


def action_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating source: records read, accepted and rejected."""
    log = read_table(spark, folder, "action_log")
    raw = read_table(spark, folder, "db_actions")
    posts = read_table(spark, folder, "action_posts")
    ok_log = F.col("user_id").between(INT32_MIN, INT32_MAX) & F.col("news_id").between(
        INT32_MIN, INT32_MAX
    ) & F.col("rating").isNotNull()
    a = log.agg(
        F.count(F.lit(1)).alias("read"), F.count_if(F.coalesce(ok_log, F.lit(False))).alias("accepted")
    )
    c0, c1 = raw.columns[:2]
    uid, nid = parse_int(F.col(c0)), item_key(F.col(c1))
    ok_raw = uid.between(INT32_MIN, INT32_MAX) & nid.between(INT32_MIN, INT32_MAX)
    d = raw.agg(
        F.count(F.lit(1)).alias("read"), F.count_if(F.coalesce(ok_raw, F.lit(False))).alias("accepted")
    )
    # A post may hold no record at all, such as an empty list.
    posts = posts.dropDuplicates(["post_id"]).select("post_id", "body")
    per_post = admitted_records(posts).groupBy("post_id").agg(F.sum(F.col("admitted").cast("int")).alias("n"))
    p = posts.select("post_id").join(per_post, "post_id", "left").fillna(0, ["n"]).agg(
        F.count(F.lit(1)).alias("read"),
        F.sum("n").alias("accepted"),
        F.sum((F.col("n") == 0).cast("int")).alias("rejected"),
    )
    return (
        a.select(F.lit("action_log").alias("source"), "read", "accepted", (F.col("read") - F.col("accepted")).alias("rejected"))
        .unionByName(d.select(F.lit("db_actions").alias("source"), "read", "accepted", (F.col("read") - F.col("accepted")).alias("rejected")))
        .unionByName(p.select(F.lit("action_posts").alias("source"), "read", F.col("accepted").cast("bigint").alias("accepted"), F.col("rejected").cast("bigint").alias("rejected")))
    )


# Reference SQL (DuckDB dialect) for tests: what the jobs above compute.
_INT_TEXT = r"'^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$'"

PARSE_ITEM_KEY_SQL = f"""
SELECT news_ref,
       CASE WHEN regexp_matches(left(news_ref, length(news_ref) - 1), '^[ \\t\\n\\x0B\\f\\r]*[+-]?[0-9]+[ \\t\\n\\x0B\\f\\r]*$')
            THEN TRY_CAST(trim(left(news_ref, length(news_ref) - 1), E' \\t\\n\\x0B\\f\\r') AS BIGINT) END AS news_id
FROM db_actions
"""

NORMALIZE_ACTIONS_SQL = """
WITH p AS (
  SELECT CASE WHEN regexp_matches(user_ref, '^[ \\t\\n\\x0B\\f\\r]*[+-]?[0-9]+[ \\t\\n\\x0B\\f\\r]*$')
              THEN TRY_CAST(trim(user_ref, E' \\t\\n\\x0B\\f\\r') AS BIGINT) END AS user_id,
         CASE WHEN regexp_matches(left(news_ref, length(news_ref) - 1), '^[ \\t\\n\\x0B\\f\\r]*[+-]?[0-9]+[ \\t\\n\\x0B\\f\\r]*$')
              THEN TRY_CAST(trim(left(news_ref, length(news_ref) - 1), E' \\t\\n\\x0B\\f\\r') AS BIGINT) END AS news_id,
         rating
  FROM db_actions)
SELECT user_id, news_id, rating FROM p WHERE user_id IS NOT NULL AND news_id IS NOT NULL
"""

FILTER_INT32_IDS_SQL = f"""
SELECT * FROM ({NORMALIZE_ACTIONS_SQL})
WHERE user_id BETWEEN -2147483648 AND 2147483647 AND news_id BETWEEN -2147483648 AND 2147483647
"""

FORMAT_TAGS_SQL = """
SELECT path, CASE WHEN tags IS NULL THEN NULL
                  ELSE array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ',') END AS tag
FROM file_meta
"""

TITLE_FROM_PATH_SQL = """
SELECT path, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS title FROM news_files
"""
