"""Web pages as WARC archives, with repeated payloads stored once.

1. Spark writes each partition as one gzip stream, the way simple tools
   compress a whole archive at once. Such a file can only be read from its
   start.
2. The normaliser inflates every file once, from start to end, and rewrites
   each record as a gzip member of its own, with a sidecar index of offsets.
3. Readers take index rows and fetch any record without the ones before it.

A task holds one record at a time, whatever the size of an archive. Every
attempt of a task writes files of its own name, and only those of finished
attempts are listed, so lost executors and repeated tasks do no harm; files
of lost attempts stay unlisted.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import run_dir, saved
from feedloom.sources.corpus import split_uri
from feedloom.sources.tables import read_table

# Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 1000
RECORDS_PER_FILE = 100_000
LEVEL = 6
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

# Records are handed on when so many bytes have come together.
_HAND_ON = 8_000_000
_LISTING = "source string, archive string, sidecar string, records bigint"
_INDEX = "archive string, offset bigint, length bigint, record_type string, record_id string"
_RECORD = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary"


def _header(*fields: tuple[str, Column | str]) -> Column:
    """``name: value`` lines; a field with a null value is left out."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit("\r\n")), F.lit(""))
    return F.concat(*[line(*field) for field in fields], F.lit("\r\n"))


def page_records(pages: DataFrame) -> DataFrame:
    """One column, ``record``: every page as a WARC record without its last
    line end.

    Needs ``page_id``, ``url``, ``html``; other columns are not read. Of pages
    with equal payloads of ``LEAST_SHARED`` bytes or more, those with the
    largest page_id are responses and the others revisit them. A null html is
    an empty payload. A null page_id is smaller than any other. Blanks and
    control characters of addresses become ``%20``.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.select("*", F.octet_length("html").alias("bytes"), F.sha2("html", 256).alias("same"))
    shared = rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("same").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "same", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    name = lambda page: F.concat(F.lit(f"<{PAGE}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = refers.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes"))))
    head = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("html"))),
        ("WARC-Refers-To", F.when(revisit, name(refers))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))),
    )
    payload = F.when(revisit, "").otherwise(F.col("html"))
    return rows.withColumn("http", http).select(F.concat(F.lit("WARC/1.1\r\n"), head, "http", payload, F.lit("\r\n")).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to a new folder, each file one gzip stream."""
    writer = records.write.option("compression", "gzip").option("lineSep", "\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(folder)


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record of an inflated archive: its fields by lower-case name,
    its header and its block; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    header, fields = [line], {}
    while (line := stream.readline()).strip():
        header.append(line)
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    size = int(fields["content-length"])
    block = stream.read(size)
    if len(block) < size or not line:
        raise EOFError("the archive ends inside a record")
    return fields, b"".join([*header, b"\r\n"]), block


def _rewrite(source: str, folder: str, level: int) -> tuple[str, str, str, int]:
    archive = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
    sidecar, records, offset = f"{archive}.index", 0, 0
    (read, old), (write, new), (_, index) = (split_uri(uri) for uri in (source, archive, sidecar))
    write.create_dir(new.rpartition("/")[0], recursive=True)
    with read.open_input_stream(old, compression=None) as raw, write.open_output_stream(new, compression=None) as out, write.open_output_stream(index, compression=None) as rows:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)
        while record := read_record(stream):
            fields, header, block = record
            member = gzip.compress(b"".join([header, block, b"\r\n\r\n"]), level, mtime=0)
            out.write(member)
            entry = {"offset": offset, "length": len(member), "record_type": fields["warc-type"], "record_id": fields["warc-record-id"]}
            rows.write(json.dumps(entry).encode() + b"\n")
            offset, records = offset + len(member), records + 1
    return source, archive, sidecar, records


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = LEVEL) -> DataFrame:
    """Rewrite all gzip archives of a folder into ``target``, one member for
    each record, with a sidecar index beside each new file.

    Returns ``source``, ``archive``, ``sidecar`` and ``records`` per file.
    Archives that already have a member for each record are rewritten alike.
    A file that ends inside a record fails the job.
    """
    # Contents are not read here: only names and sizes.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "length").where("length > 0")
    files = files.repartition(max(1, files.count())).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_rewrite(path, target, level) for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k == 3 else pa.string()) for k, c in enumerate(list(zip(*found)) or [()] * 4)], names=["source", "archive", "sidecar", "records"])

    return saved(files.mapInArrow(run, _LISTING), "archives")


def read_index(archives: DataFrame) -> DataFrame:
    """Archive, offset, length, type and id of every record of ``archives``
    (archive, sidecar), from the sidecar files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, sidecar in zip(batch.column("archive").to_pylist(), batch.column("sidecar").to_pylist()):
                files, path = split_uri(sidecar)
                with files.open_input_stream(path, compression=None) as stream:
                    entries = [json.loads(line) for line in stream.read().splitlines()]
                columns = [pa.array([e[k] for e in entries], kind) for k, kind in (("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()))]
                yield pa.RecordBatch.from_arrays([pa.array([archive] * len(entries), pa.string()), *columns], names=["archive", "offset", "length", "record_type", "record_id"])

    archives = archives.select("archive", "sidecar")
    return archives.repartition(max(1, archives.count())).mapInArrow(run, _INDEX)


def _parsed(member: bytes) -> tuple:
    fields, _, block = read_record(io.BytesIO(gzip.decompress(member)))
    head, _, payload = block.partition(b"\r\n\r\n")
    size = next((int(line.partition(b":")[2]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")), None)
    revisit = fields["warc-type"] == "revisit"
    return (
        fields["warc-type"], fields["warc-record-id"].strip("<>"), fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-target-uri"),
        fields.get("warc-payload-digest", "").rpartition(":")[2] or None, size, None if revisit else payload,
    )


def read_records(index: DataFrame) -> DataFrame:
    """The records at the rows of an index (archive, offset, length), each
    fetched alone. A revisit has no payload, only its digest and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        rows, held = [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != opened:
                    if stream:
                        stream.close()
                    files, path = split_uri(archive)
                    opened, stream = archive, files.open_input_file(path)
                stream.seek(offset)
                rows.append(_parsed(stream.read(length)))
                held += len(rows[-1][-1] or b"") + 200
                if held > _HAND_ON:
                    yield _record_batch(rows)
                    rows, held = [], 0
        if stream:
            stream.close()
        yield _record_batch(rows)

    return index.select("archive", "offset", "length").mapInArrow(run, _RECORD)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [field.split()[0] for field in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names=names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages table written as WARC archives, normalised and read back:
    size and digest of every payload, and which page each revisit refers to."""
    target = run_dir(spark, "warc")
    write_archives(page_records(read_table(spark, folder, "pages")), f"{target}/whole")
    records = read_records(read_index(normalise_archives(spark, f"{target}/whole", f"{target}/members")))
    page = lambda name: F.replace(name, F.lit(PAGE), F.lit("")).cast("bigint")
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )
