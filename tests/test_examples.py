"""Small worked examples with hand-computed results."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.functions.sigfig import two_significant_texts
from spendlens.operators import bayes, evaluation, payments


def test_spend_shares_ratio_of_sums(spark):
    rows = [(1, 1, 10, 30), (2, 1, 50, 10), (3, 2, 0, 0), (4, 3, 5, None), (5, 4, 5, None),
            (6, 4, 5, 30), (6, 4, 5, 30)]  # last row is a repeated delivery
    df = spark.createDataFrame(rows, "pay_id long, uno long, food long, edu long")
    got = {r["uno"]: (r["food"], r["edu"]) for r in
           payments.spend_shares(payments.distinct_payments(df), cols=("food", "edu")).collect()}
    assert got[1] == pytest.approx((0.6, 0.4))
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4] == pytest.approx((0.25, 0.75))


def _exact_two_significant(x: float) -> str:
    if x == 0:
        return "0.0"
    sign, d = ("-" if x < 0 else ""), abs(Decimal(x))
    e = d.adjusted()
    n = int(d.scaleb(1 - e).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if n == 100:
        n, e = 10, e + 1
    if e < -6 or e >= 2:
        return f"{sign}{n // 10}.{n % 10}e{'-' if e < 0 else '+'}{abs(e)}"
    if e == 1:
        return f"{sign}{n}"
    if e == 0:
        return f"{sign}{n // 10}.{n % 10}"
    return f"{sign}0.{'0' * (-e - 1)}{n}"


def _render(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r["t"] for r in df.select(two_significant_texts(F.array("x"))[0].alias("t")).collect()]


def test_two_significant_digits_examples(spark):
    cases = {0.04567: "0.046", 0.0996: "0.10", 0.1: "0.10", 0.125: "0.13", 0.145: "0.14",
             0.285: "0.28", 1.0: "1.0", 0.0: "0.0", -0.0123: "-0.012", 1.2e-7: "1.2e-7",
             150.0: "1.5e+2", 99.7: "1.0e+2", 1e-6: "0.0000010"}
    assert _render(spark, list(cases)) == list(cases.values())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=1e-19, max_value=1e3, allow_nan=False), min_size=50, max_size=200))
def test_two_significant_digits_match_exact_decimal(spark, values):
    values = values + [round(v, 3) + 0.0005 for v in values]
    assert _render(spark, values) == [_exact_two_significant(v) for v in values]


def test_naive_bayes_example(spark):
    examples = spark.createDataFrame(
        [(1, "P", {"a": 0.53, "b": 0.33, "c": 0.14}), (2, "Q", {"d": 0.53, "c": 0.33, "b": 0.14})],
        "example_id long, label string, features map<string,double>")
    model = bayes.fit(bayes.counts_from_examples(examples))
    profile = spark.createDataFrame([(1, 0.5, 0.3, 0.2)], "uno long, a double, b double, c double")
    terms = bayes.model_terms(model, ("a", "b", "c"))
    scores = {}
    for label in terms:
        prior, lls = terms[label]
        scores[label] = prior + 0.5 * lls["a"] + 0.3 * lls["b"] + 0.2 * lls["c"]
    assert scores["P"] == pytest.approx(-1.978192, abs=1e-6)
    assert scores["Q"] == pytest.approx(-2.206241, abs=1e-6)
    got = bayes.predict_wide(profile, model, ("a", "b", "c"), ["uno"]).first()
    assert got["pay_mbti"] == "P" and got["score"] == pytest.approx(-1.978192, abs=1e-6)


def test_ndcg_example(spark):
    held = spark.createDataFrame([("u", "x", 5.0), ("u", "y", 3.0)], "source string, target string, rate double")
    recs = spark.createDataFrame([("u", "y", 1), ("u", "z", 2), ("u", "x", 3)],
                                 "s_mbti string, o_mbti string, rank int")
    r = evaluation.ndcg_by_source(recs, held).first()
    assert r["dcg"] == pytest.approx(5.5)
    assert r["ideal_dcg"] == pytest.approx(5 + 3 / math.log2(3))
    assert r["ndcg"] == pytest.approx(0.797935, abs=1e-6)


def test_two_significant_digits_of_tiny_near_ties(spark):
    values = [float(f"{d}.5e-{e}") for d in range(10, 100, 7) for e in range(10, 20)]
    assert _render(spark, values) == [_exact_two_significant(v) for v in values]


def test_late_payments_are_filtered_before_deduplication(spark, small):
    from spendlens.plans.queries import late_payment_audit
    plan = late_payment_audit(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter") and plan.count("Filter") == 1
