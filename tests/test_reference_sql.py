"""Jobs return what their reference SQL does, on the given tables."""

import os
from collections import Counter

import duckdb
import pytest

from feedloom.plans import catalog, history, ingest
from feedloom.sources.tables import read_table

JOBS = {
    catalog.hot_articles: catalog.HOT_ARTICLES_SQL,
    catalog.match_tag: catalog.MATCH_TAG_SQL,
    history.seen_items: history.SEEN_ITEMS_SQL,
    history.read_items: history.READ_ITEMS_SQL,
    history.exclude_read: history.EXCLUDE_READ_SQL,
    history.orphan_actions: history.ORPHAN_ACTIONS_SQL,
    ingest.parse_item_key: ingest.PARSE_ITEM_KEY_SQL,
    ingest.normalize_actions: ingest.NORMALIZE_ACTIONS_SQL,
    ingest.filter_int32_ids: ingest.FILTER_INT32_IDS_SQL,
    ingest.format_tags: ingest.FORMAT_TAGS_SQL,
    ingest.title_from_path: ingest.TITLE_FROM_PATH_SQL,
}
TABLES = ["news_articles", "news_files", "file_meta", "action_log", "db_actions"]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, data_dir, job):
    folder = os.path.join(data_dir, "odd")
    with duckdb.connect() as database:
        for table in TABLES:
            database.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        want = Counter(database.sql(JOBS[job]).fetchall())
    assert Counter(map(tuple, job(spark, folder).collect())) == want


def test_tag_lists_and_counts_agree_with_single_tags(spark, data_dir):
    """Every pair of tag and row, and how often a tag is asked for, against
    DuckDB's own substring search; tags with wildcards are left to others."""
    folder = os.path.join(data_dir, "odd")
    tags = catalog.requested_tags(read_table(spark, folder, "feed_requests")).toPandas()
    asked = Counter(tags["tag"])
    plain = [t for t in asked if "%" not in t and "_" not in t]
    with duckdb.connect() as database:
        rows = database.sql(f"SELECT news_id, tag FROM '{folder}/news_articles.parquet' WHERE news_id IS NOT NULL AND tag IS NOT NULL").fetchall()
    want = {t: sum(t in tag for _, tag in rows) for t in plain}
    got = {r["req_tag"]: (r["requests"], r["matches"]) for r in catalog.tag_match_counts(spark, folder).collect()}
    assert set(got) == set(asked)
    assert {t: got[t] for t in plain} == {t: (asked[t], want[t]) for t in plain}
    tops = Counter(r["req_tag"] for r in catalog.top_per_tag(spark, folder, 20).collect())
    assert {t: tops[t] for t in plain} == {t: min(20, want[t]) for t in plain}
    pairs = Counter(r["req_tag"] for r in catalog.join_tags(spark, folder).collect())
    assert {t: pairs[t] for t in plain} == want
