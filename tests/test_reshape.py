"""Ranking and reduction helpers on hand-built rows with ties and a hot key."""

from pyspark.sql import functions as F

from spendlens.operators.reshape import first_per_key, latest_per_key, to_long, top_k_per_group


def _rows(spark):
    hot = [(1, i, float(i % 7)) for i in range(3000)]  # one key holds most rows
    cold = [(2, 1, 5.0), (2, 2, 5.0), (3, 9, None)]
    return spark.createDataFrame(hot + cold, "k long, id long, v double").repartition(6)


def test_top_k_and_first_are_repeatable(spark):
    df = _rows(spark)
    top = top_k_per_group(df, ["k"], [F.col("v").desc_nulls_last(), F.col("id").asc()], 3)
    got = sorted((r["k"], r["rank"], r["id"]) for r in top.collect())
    assert got[:3] == [(1, 1, 6), (1, 2, 13), (1, 3, 20)]
    assert [(k, r, i) for k, r, i in got if k == 2] == [(2, 1, 1), (2, 2, 2)]
    first = {r["k"]: r["id"] for r in first_per_key(df, ["k"], [F.col("v").desc_nulls_last(), F.col("id")]).collect()}
    assert first == {1: 6, 2: 1, 3: 9}


def test_latest_per_key_breaks_ties_by_the_second_column(spark):
    df = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 9, 3, "c"), (2, None, 1, "d")],
                               "k long, ts long, id long, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["ts", "id"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_to_long_keeps_or_drops_nulls(spark):
    df = spark.createDataFrame([(1, 0.5, None)], "k long, a double, b double")
    assert to_long(df, ["k"], ["a", "b"]).count() == 2
    assert [tuple(r) for r in to_long(df, ["k"], ["a", "b"], drop_nulls=True).collect()] == [(1, "a", 0.5)]
