"""Archives written, normalised and read back; pages are made up for the test."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from feedloom.llm import warc
from feedloom.sources.corpus import split_uri

LONG = "é" * 500  # 1,000 bytes
PAGES = [
    (1, "https://a.example/x", LONG), (5, "https://a.example/y", LONG), (3, None, LONG), (3, None, LONG),
    (7, "https://b.example/a b\r\nWARC-Type: forged", "short"), (8, "u", "short"), (9, "u", None), (10, "u", ""),
    (11, "u", "WARC/1.1\r\n\r\n" * 200), (12, "u", "x" * 3_000_000), (13, "u", "a" * 999), (14, "u", "a" * 999), (None, "u", LONG), (None, "u", "b" * 2000), (None, "u", "b" * 2000),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('warc')}"
    pages = spark.createDataFrame([(*p, "old") for p in PAGES], "page_id bigint, url string, html string, record string").repartition(3)
    warc.write_archives(warc.page_records(pages), f"{folder}/whole")
    return warc.normalise_archives(spark, f"{folder}/whole", f"{folder}/members")


def test_pages_survive_the_round_trip(archives):
    got = sorted(
        ((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"]) for r in warc.read_records(warc.read_index(archives)).collect()),
        key=str,
    )
    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        last = 5 if html == LONG and page != 5 else None
        digest = hashlib.sha1(payload).hexdigest()
        want.append((f"urn:page:{'' if page is None else page}", "revisit" if last else "response", last and f"urn:page:{last}", len(payload), digest, None if last else payload))
    assert got == sorted(want, key=str)


def test_every_record_is_a_member_at_its_offset(archives):
    rows = warc.read_index(archives).collect()
    assert len(rows) == len(PAGES) == archives.agg(F.sum("records")).first()[0]
    for r in rows:
        files, path = split_uri(r["archive"])
        with files.open_input_file(path) as stream:
            stream.seek(r["offset"])
            text = gzip.decompress(stream.read(r["length"]))
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and r["record_id"].encode() in text


def test_one_record_is_read_without_the_others(archives):
    found = warc.read_records(warc.read_index(archives).where(F.col("record_id") == "<urn:page:12>"))
    assert [r["payload_bytes"] for r in found.collect()] == [3_000_000]


def test_an_archive_cut_short_is_refused(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <x>\r\nContent-Length: 50\r\n\r\nshort"))
    with pytest.raises(Exception, match="ends inside a record"):
        warc.normalise_archives(spark, f"file://{tmp_path}", f"file://{tmp_path}/new")


def test_no_pages_give_no_records(spark, tmp_path):
    warc.write_archives(warc.page_records(spark.createDataFrame([], "page_id bigint, url string, html string")), f"file://{tmp_path}/whole")
    assert warc.read_records(warc.read_index(warc.normalise_archives(spark, f"file://{tmp_path}/whole", f"file://{tmp_path}/members"))).count() == 0
