"""Approximate queries against exact brute-force answers."""

import os

import numpy as np
import pytest

from oracle_compare import duck
from spendlens.plans import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing table folder")
    return path


def test_distinct_payers_within_five_percent(spark, base):
    exact = dict(duck(base).sql(
        "SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT uno) AS n "
        "FROM pay_history WHERE uno IS NOT NULL AND paid_at IS NOT NULL GROUP BY 1").fetchall())
    rows_exact = dict(duck(base).sql(
        "SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT pay_id) AS n "
        "FROM pay_history WHERE uno IS NOT NULL AND paid_at IS NOT NULL GROUP BY 1").fetchall())
    got = queries.distinct_payers_approx(spark, base).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        assert abs(r["payers"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
        assert r["n_rows"] == rows_exact[r["day"]]
