"""Decoding raw article files of unknown character set.

Rule, in order: a UTF-16 byte-order mark means UTF-16; valid UTF-8 is UTF-8;
valid GBK is GBK; if at least half of the bytes lie in valid UTF-8
sequences, UTF-8 with the other bytes dropped ('UTF-8-lossy'); otherwise the
file is undecodable (NULL encoding and text).

Most files are clean UTF-8 and are decoded JVM-side by a cast; only the rest
go through an Arrow-batched pandas function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECODED = "encoding string, text string"


def decode_bytes(data: bytes | None) -> tuple[str | None, str | None]:
    """(encoding, text) of one file's bytes by the rule above."""
    if data is None:
        return None, None
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "UTF-16", data.decode("utf-16", errors="ignore")
    try:
        return "UTF-8", data.decode("utf-8")
    except UnicodeDecodeError:
        pass
    try:
        return "GBK", data.decode("gbk")
    except UnicodeDecodeError:
        pass
    lossy = data.decode("utf-8", errors="ignore")
    if 2 * len(lossy.encode("utf-8")) >= len(data):
        return "UTF-8-lossy", lossy
    return None, None


def _decode_batches(batches):
    for pdf in batches:
        pairs = [decode_bytes(b) for b in pdf["content"]]
        yield pd.DataFrame(
            {
                "path": pdf["path"],
                "encoding": [p[0] for p in pairs],
                "text": [p[1] for p in pairs],
            }
        )


def transcode(files: DataFrame) -> DataFrame:
    """(path, content) -> (path, encoding, text)."""
    bom = F.hex(F.substring("content", 1, 2)).isin("FFFE", "FEFF")
    as_text = F.col("content").cast("string")
    clean = F.is_valid_utf8(as_text) & ~bom
    fast = files.where(clean).select("path", F.lit("UTF-8").alias("encoding"), as_text.alias("text"))
    slow = files.where(~clean).select("path", "content").mapInPandas(
        _decode_batches, "path string, encoding string, text string"
    )
    return fast.unionByName(slow)
