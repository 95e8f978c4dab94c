"""Strict parsing of numbers held as text, and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_integer(text: Column, to: DataType | str) -> Column:
    """An optionally signed run of digits cast to ``to``; null otherwise.

    Values that do not fit the target type are null as well.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(to))


def parse_decimal(text: Column) -> Column:
    """A decimal number (exponent allowed) as a double; null otherwise."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))
