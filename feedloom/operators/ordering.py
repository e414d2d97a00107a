"""Dense 0-based positions over a whole table without a one-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import saved

# monotonically_increasing_id holds the partition above this many bits and
# the row's place in its partition below.
_PLACE_BITS = 33


def dense_positions(df: DataFrame, order: list[Column], name: str = "pos", start: int = 0) -> DataFrame:
    """Add ``name`` = start + 0-based place of each row in ``order``.

    A range-partitioned sort orders the table over many tasks and is written
    once with each row's partition and place in it. Both the partitions' sizes
    (one small row each, broadcast) and the positions come from that table,
    so they cannot disagree.
    """
    ordered = saved(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("__at", _PLACE_BITS).alias("__part")
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("__part", F.coalesce(before, F.lit(0)).alias("__off"))
    place = F.col("__at") - F.shiftleft("__part", _PLACE_BITS)
    return (
        ordered.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, F.lit(start) + F.col("__off") + place)
        .drop("__part", "__off", "__at")
    )
