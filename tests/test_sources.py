"""Corpus folders and relational tables, read in parts; contents are made up."""

import uuid

from feedloom.sources.corpus import read_corpus

# The database keeps text as CLOB, which it cannot compare.
WHO = 'CAST("who" AS VARCHAR(50))'
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_every_file_of_every_folder_is_read(spark, tmp_path):
    want = {}
    for folder in ("daily", "with space", "empty"):
        (tmp_path / folder / "inner").mkdir(parents=True)
        for k, name in enumerate([] if folder == "empty" else ["a.txt", ".hidden", "_b", "c d.x.txt", "none"]):
            want[f"file:{tmp_path}/{folder}/{name}"] = b"\x00\xff" * k
            (tmp_path / folder / name).write_bytes(b"\x00\xff" * k)
        (tmp_path / folder / "inner" / "deep.txt").write_bytes(b"not read")
    folders = [f"file:{tmp_path}/{name}" for name in ("daily", "with space", "empty")]
    rows = read_corpus(spark, folders, files_per_task=3).collect()
    assert {r["path"]: bytes(r["content"]) for r in rows} == want and len(rows) == len(want)
    assert all(r["length"] == len(r["content"]) and r["modification_time"] for r in rows)
    assert read_corpus(spark, []).count() == 0
