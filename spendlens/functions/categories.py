"""The ten spending categories, in their canonical order."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spending categories of a payment record, in the order used by every output.
CATEGORIES = ("shopping", "beauty", "transport", "food", "edu",
              "health", "culture", "utility", "family", "etc")


def row_total(cols=CATEGORIES) -> Column:
    """Sum of the columns with ``+``: one null makes the total null."""
    return reduce(add, [F.col(c) for c in cols])


def any_of(cols, predicate) -> Column:
    """True when ``predicate(col)`` holds for any column; nulls count as false."""
    return reduce(lambda a, b: a | b,
                  [F.coalesce(predicate(F.col(c)), F.lit(False)) for c in cols])


def all_of(cols, predicate) -> Column:
    """True when ``predicate(col)`` holds for every column; nulls count as false."""
    return reduce(lambda a, b: a & b,
                  [F.coalesce(predicate(F.col(c)), F.lit(False)) for c in cols])
