from pyspark.sql import functions as F

from feedloom.operators.ordering import dense_positions


def test_positions_are_dense_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5003).alias("x"))
    rows = dense_positions(df, [F.col("x").desc()], "pos", 10).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(10, 5010))
    assert [r["x"] for r in rows] == sorted((r["x"] for r in rows), reverse=True)


def test_positions_stay_distinct_beside_wide_columns(spark):
    df = spark.range(400_000, numPartitions=16).select(F.md5(F.col("id").cast("string")).alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("text"))
    got = dense_positions(df, [F.col("k")], "pos").agg(F.count_distinct("pos").alias("n"), F.min("pos").alias("a"), F.max("pos").alias("z")).first()
    assert (got["n"], got["a"], got["z"]) == (400_000, 0, 399_999)


def test_no_rows(spark):
    assert dense_positions(spark.range(0), [F.col("id")]).count() == 0
