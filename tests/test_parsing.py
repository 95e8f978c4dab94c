"""Parsers on small hand-built rows, including malformed ones.

All payloads, names and amounts below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from spendlens.operators import bayes, ratings
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _responses(spark, rows):
    return spark.createDataFrame([(i, u, k, T0 + dt.timedelta(hours=i), p) for i, (u, k, p) in enumerate(rows)],
                                 "response_id long, uno long, kind string, fetched_at timestamp, payload string")


def test_example_parsing(spark):
    rows = [(1, " enfj ", '{"shopping": 0.5, "beauty": 1, "rent": 0.2}'),
            (2, "ENFJ", '{"shopping": "0.5"}'),
            (3, "ENFJ", '{}'),
            (4, "ENFJ", '{"shopping": 0.5'),
            (5, "XXXX", '{"shopping": 0.5}'),
            (6, "ENFJ", '{"rent": 0.5}'),
            (7, "ENFJ", None)]
    df = spark.createDataFrame([(i, s, d, T0) for i, s, d in rows],
                               "example_id long, s_mbti string, d string, labelled_at timestamp")
    accepted, rejected = bayes.parse_examples(df)
    long = sorted((r["example_id"], r["label"], r["feature"], r["value"])
                  for r in bayes.example_features_long(accepted).collect())
    assert long == [(1, "ENFJ", "beauty", 1.0), (1, "ENFJ", "shopping", 0.5)]
    assert sorted(r["example_id"] for r in rejected.collect()) == [2, 3, 4, 5, 6, 7]


def test_rating_validation(spark):
    rows = [(1, 7, " enfp", "intj ", 4.0), (2, 7, "ENFP", "INTJ", 6.0), (3, 7, "XXXX", "INTJ", 3.0),
            (4, 7, "ENFP", "INTJ", float("nan")), (5, 7, None, "INTJ", None), (5, 7, None, "INTJ", None)]
    df = spark.createDataFrame([(i, u, s, t, r, T0) for i, u, s, t, r in rows],
                               "rating_id long, rater_uno long, source_mbti string, target_mbti string, "
                               "rate double, rated_at timestamp")
    valid, bad = ratings.clean_ratings(df)
    assert [(r["source"], r["target"]) for r in valid.collect()] == [("ENFP", "INTJ")]
    reasons = {r["rating_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "invalid_rate", 3: "invalid_source", 4: "invalid_rate",
                       5: "invalid_source,invalid_rate"}


def test_digits_before_a_newline_are_no_number(spark):
    from spendlens.functions.numbers import parse_decimal, parse_integer
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("1.5\n",)], "s string")
    assert [tuple(r) for r in rows.select(parse_integer(F.col("s"), "int"), parse_decimal(F.col("s"))).collect()] == [
        (12, 12.0), (None, None), (-3, -3.0), (None, None)]
