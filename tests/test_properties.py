"""Laws the jobs must obey, checked on the small table folder."""

import re

import pytest
from pyspark.sql import functions as F

from spendlens.functions.categories import CATEGORIES
from spendlens.operators import bayes, payments, ratings
from spendlens.plans import queries
from spendlens.sources.tables import read_table


def test_shares_add_up_to_one(spark, small):
    shares = queries.spend_profiles(spark, small).where(F.col("shopping").isNotNull())
    total = sum(F.col(c) for c in CATEGORIES)
    assert shares.where(F.abs(total - 1.0) > 1e-9).count() == 0


def test_shares_ignore_order_split_and_repeats(spark, small):
    raw = read_table(spark, small, "pay_history")
    again = raw.unionByName(raw.sample(fraction=0.3, seed=7)).repartition(7)
    a = sorted(payments.spend_profiles(raw).collect())
    b = sorted(payments.spend_profiles(again).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x["uno"] == y["uno"]
        for c in CATEGORIES:
            assert (x[c] is None and y[c] is None) or x[c] == pytest.approx(y[c])


def test_split_is_disjoint_and_complete(spark, small):
    pairs = queries.type_pair_ratings(spark, small)
    split = ratings.split_holdout(pairs)
    assert split.count() == pairs.count()
    assert split.groupBy("source", "target").count().where("count > 1").count() == 0
    assert split.where(F.col("is_test").isNull()).count() == 0


def test_bayes_update_equals_retraining(spark, small):
    accepted, _ = bayes.parse_examples(read_table(spark, small, "pay_examples"))
    seed = bayes.counts_from_prototypes(read_table(spark, small, "pay_prototypes"))
    first, second = accepted.randomSplit([0.5, 0.5], seed=3)
    once = bayes.fit(seed.union(bayes.counts_from_examples(accepted)))
    twice = bayes.fit(seed.union(bayes.counts_from_examples(first))
                      .union(bayes.counts_from_examples(second)))
    a = {(r["label"], r["feature"]): r for r in once.collect()}
    b = {(r["label"], r["feature"]): r for r in twice.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["log_likelihood"] == pytest.approx(b[k]["log_likelihood"])
        assert a[k]["n_examples"] == b[k]["n_examples"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    filters = re.search(r"PushedFilters: \[([^\]]*)\]", _plan(queries.late_payment_audit(spark, small)))
    assert "IsNotNull(paid_at)" in filters[1]
    shares_plan = _plan(queries.payments_without_profile(spark, small))
    assert "ReadSchema: struct<pay_id:bigint,uno:bigint,paid_at:timestamp>" in shares_plan


def _query_names():
    import inspect
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == queries.__name__
                  and not n.endswith("_stream"))
