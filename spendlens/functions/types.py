"""Personality-type (MBTI) codes and their validation."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four letter pairs of a type code; a valid code takes one letter of each.
TYPE_LETTERS = (("E", "I"), ("N", "S"), ("F", "T"), ("J", "P"))

MBTI_CODES = tuple("".join(p) for p in product(*TYPE_LETTERS))


def is_code(c: Column) -> Column:
    """True when the value, as stored, is one of the 16 upper-case codes."""
    return F.coalesce(c.isin(*MBTI_CODES), F.lit(False))


def clean_code(c: Column) -> Column:
    """Trim spaces and upper-case; null unless the result is a valid code."""
    cleaned = F.upper(F.trim(c))
    return F.when(cleaned.isin(*MBTI_CODES), cleaned)
