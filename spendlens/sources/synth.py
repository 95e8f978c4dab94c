"""Distributed generators of test inputs of any size.

Values come from a hash of a seed, the row id and the column, so a table is
the same for any number of partitions and any rerun, and is generated in
parallel by ``spark.range`` without passing through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import CATEGORIES

# Exclusive upper bounds of each generated amount; the rest use DEFAULT_BOUND.
AMOUNT_BOUNDS = {"beauty": 50_000, "transport": 50_000, "health": 30_000}
DEFAULT_BOUND = 10_000


def _uniform(seed: int, column: str, bound: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(column)), F.lit(bound))


def generate_payments(spark: SparkSession, n_rows: int, n_users: int = 100, seed: int = 42,
                      bounds: dict[str, int] | None = None) -> DataFrame:
    """``n_rows`` payment rows: ``uno`` below ``n_users`` and ten amounts."""
    limits = {c: DEFAULT_BOUND for c in CATEGORIES} | AMOUNT_BOUNDS | (bounds or {})
    return spark.range(n_rows).select(
        F.col("id").alias("pay_id"), _uniform(seed, "uno", n_users).alias("uno"),
        *[_uniform(seed, c, limits[c]).alias(c) for c in CATEGORIES])


def generate_answers(spark: SparkSession, n_users: int = 10, n_questions: int = 15,
                     n_choices: int = 4, seed: int = 42) -> DataFrame:
    """Questionnaire answers: users ``1..n_users``, answers ``0..n_choices-1``."""
    base = spark.range(1, n_users + 1)
    return base.select(F.col("id").alias("uno"),
                       *[_uniform(seed, f"no_{q}", n_choices).cast("int").alias(f"no_{q}")
                         for q in range(1, n_questions + 1)])
