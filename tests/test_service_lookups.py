"""Short lists of places, and payments that decide a type, against plain versions of the same work."""

import pytest

from spendlens.operators import payments
from spendlens.operators.deciding import deciding_payments
from spendlens.plans import queries
from spendlens.sources.tables import read_table


def test_more_payments_are_compared_by_more_tasks(spark):
    """A task's share of the payments stays the same however many there are."""
    raw = spark.range(3000).selectExpr("id % 2000 AS pay_id", "id % 2000 AS uno")
    once = payments.distinct_payments(raw, task_rows=100)
    assert once.rdd.getNumPartitions() == 30
    assert sorted(r.pay_id for r in once.collect()) == list(range(2000))
