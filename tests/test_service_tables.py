"""Tables derived from several jobs, against plain computations over their parts."""

import datetime as dt
import math

import pytest

from spendlens.operators import ratings
from spendlens.operators.answers import types_from_answers
from spendlens.operators.payments import category_spend_totals
from spendlens.functions.categories import CATEGORIES
from spendlens.plans import queries
from spendlens.sources.schemas import MBTI_ANSWERS, PAY_HISTORY, TYPE_RATINGS
from spendlens.sources.tables import read_table
from spendlens.streaming.changelog import latest_complete_version

NOON = dt.datetime(2024, 3, 1, 12)


def test_answers_predict_the_declared_types(spark):
    none = [None] * 13
    answers = spark.createDataFrame(
        [(1, 0, 1, *none), (2, 0, 1, *none), (3, 3, 2, *none), (4, 3, None, *none), (5, 9, -1, *none), (6, None, 2, *none)],
        MBTI_ANSWERS)
    people = spark.createDataFrame([(1, " infp"), (2, "INFP"), (3, "ESTJ "), (4, "nope"), (5, "ESTJ")], "uno bigint, u_mbti string")
    got = {r.uno: (r.declared, r.predicted) for r in types_from_answers(answers, people).collect()}
    assert got == {1: ("INFP", "INFP"), 2: ("INFP", "INFP"), 3: ("ESTJ", "ESTJ"), 4: (None, "ESTJ"), 6: (None, "ESTJ")}
    assert types_from_answers(answers, people.where("uno = 4")).count() == 0


def test_spend_totals_read_payments_once(spark):
    def paid(pay_id, uno, food):
        return (pay_id, uno, NOON, NOON, *[food if c == "food" else None for c in CATEGORIES])
    raw = spark.createDataFrame([paid(1, 7, 5), paid(1, 7, 5), paid(2, 7, 4), paid(3, None, 3), paid(4, 8, 0)], PAY_HISTORY)
    got = {r.category: tuple(r)[1:] for r in category_spend_totals(raw).collect()}
    assert got["food"] == (12, 3, 1) and got["edu"] == (None, 0, 0)
    empty = {tuple(r)[1:] for r in category_spend_totals(raw.limit(0)).collect()}
    assert empty == {(None, 0, 0)}


def test_rating_report_counts_each_problem(spark):
    rows = [(1, 1, "INFP", "ESTJ", 3.0), (1, 1, "INFP", "ESTJ", 3.0), (2, 1, "infp ", "ESTJ", 4.0),
            (3, 1, "x", "ESTJ", 9.0), (4, 2, "INFP", "?", 2.0)]
    values = {"rating_id": 0, "rater_uno": 1, "source_mbti": 2, "target_mbti": 3, "rate": 4}
    raw = spark.createDataFrame([tuple(r[values[f.name]] if f.name in values else NOON for f in TYPE_RATINGS) for r in rows],
                                TYPE_RATINGS)
    assert {r.reason: r.n for r in ratings.rating_quality_report(raw).collect()} == {
        "repeated_delivery": 1, "invalid_source": 1, "invalid_target": 1, "invalid_rate": 1, "superseded": 1}
