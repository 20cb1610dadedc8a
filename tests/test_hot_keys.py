from pyspark.sql import functions as F

from bucketry.operators.hot_keys import join_summaries


def test_summaries_reach_the_rows_of_large_small_and_null_groups(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 40}" if i % 7 else None, i % 2) for i in range(600)]
    frame = spark.createDataFrame(rows, "id long, name string, half int")
    sums = frame.groupBy("half", "name").agg(F.count("*").alias("n"), F.max("id").alias("latest"))
    want = {(h, k): max(i for i, name, half in rows if (half, name) == (h, k)) for _, k, h in rows if k is not None}
    for largest in (1, 5, 256):
        got = join_summaries(frame, sums, ["half", "name"], "n", F.col("id").cast("string"), largest)
        assert got.columns == ["id", "name", "half", "latest"]
        assert sorted(map(tuple, got.collect())) == [(i, k, h, want.get((h, k))) for i, k, h in rows]
