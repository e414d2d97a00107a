"""Corpus folders: one file per article, one folder per publisher.

Spark's ``binaryFile`` source skips empty files and names starting with
'.' or '_', but every file of a corpus folder is an article candidate. So a
data source of its own lists each folder (not recursively) in a task, and the
bytes are read inside further tasks through Arrow's filesystem layer (local,
HDFS, S3, GCS ...). The driver only learns how many files there are.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedloom.session import saved

LISTING = "path string, modification_time timestamp, length bigint"
FILES = "path string, modification_time timestamp, length bigint, content binary"
_HAND_ON = 32_000_000


def split_uri(uri: str):
    """(filesystem, path) of a URI; local paths may contain spaces."""
    if uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file://"):]
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def _as_uri(fs: pafs.FileSystem, path: str) -> str:
    return f"file:{path}" if isinstance(fs, pafs.LocalFileSystem) else f"{fs.type_name}://{path}"


def list_folder(folder: str) -> list[tuple]:
    """(path URI, modification time, length) of every file directly in
    ``folder``."""
    fs, root = split_uri(folder)
    infos = fs.get_file_info(pafs.FileSelector(root, recursive=False))
    return [
        (_as_uri(fs, i.path), i.mtime, i.size)
        for i in infos
        if i.type == pafs.FileType.File
    ]


class CorpusListing(DataSource):
    """``spark.read.format("corpus_listing").option("folders", <JSON list>)``:
    the files of each folder, listed by a task of its own."""

    @classmethod
    def name(cls) -> str:
        return "corpus_listing"

    def schema(self) -> str:
        return LISTING

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(json.loads(self.options["folders"]))


class _FolderReader(DataSourceReader):
    def __init__(self, folders: list[str]):
        self.folders = folders

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(folder) for folder in self.folders]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from list_folder(partition.value)


def _with_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files of each batch, handed on when so many bytes are read."""
    for batch in batches:
        first, contents, held = 0, [], 0
        for place, uri in enumerate(batch.column("path").to_pylist(), 1):
            fs, path = split_uri(uri)
            with fs.open_input_stream(path, compression=None) as stream:
                contents.append(stream.read())
            held += len(contents[-1])
            if held > _HAND_ON or place == len(batch):
                yield batch.slice(first, place - first).append_column("content", pa.array(contents, pa.binary()))
                first, contents, held = place, [], 0


def read_corpus(spark: SparkSession, folders: list[str], files_per_task: int = 256) -> DataFrame:
    """(path, modification_time, length, content) of every file of the
    folders, hidden and empty files included."""
    if not folders:
        return spark.createDataFrame([], FILES)
    spark.dataSource.register(CorpusListing)
    listing = saved(spark.read.format("corpus_listing").option("folders", json.dumps(folders)).load(), "corpus-listing")
    return listing.repartition(max(1, math.ceil(listing.count() / files_per_task))).mapInArrow(_with_content, FILES)


def publisher(path_col: str = "path"):
    """The folder just above each file: its publisher."""
    return F.substring_index(F.substring_index(F.col(path_col), "/", -2), "/", 1)
