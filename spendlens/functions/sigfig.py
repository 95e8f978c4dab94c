"""Two-significant-digit rendering of doubles, as stored tendency text.

The value rounded is the exact binary value of the double, with ties going
away from zero: 0.125 becomes "0.13" but 0.145 (stored as 0.14499...) becomes
"0.14".  Plain notation is used for rounded magnitudes from 1e-6 up to below
100, exponent form ("1.2e-7", "1.5e+2") outside that range; zero is "0.0".

The digits follow from ``a * 10^k``.  That product is inexact, so where it
comes near a tie ``n + 0.5`` an error-free one decides: ``a`` and 10^k, an exact
double for ``k <= 22``, are each split into two 26-bit halves (Dekker), so all
partial products are exact and so is the sign of the difference.  For values of
10 and more the tie ``(n + 0.5) * 10^j`` is itself an exact double and is
compared directly.  Magnitudes below 1e-21 fall back to the rounded product.
An exponent that is one off next to a power of ten gives the same text, as 100
is carried and 10 is no tie.

The values of a row are an array, which passes through a few small steps:
nothing is repeated per value, neither rows nor expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def _high(value):
    return _SPLITTER * value - (_SPLITTER * value - value)


# 10^0 to 10^22, the powers of ten that are exact doubles, and their two halves.
_POWERS = [10.0 ** k for k in range(23)]
_HIGH = [_high(p) for p in _POWERS]
_LOW = [p - h for p, h in zip(_POWERS, _HIGH)]


# A scaled value this far from a tie is rounded rightly without a closer look.
_NEAR = 1e-9


def _not_below(a: Column, k: Column, tie: Column) -> Column:
    """Whether ``a * 10^k`` is at least ``tie``, a small half-integer."""
    power = F.pow(F.lit(10.0), k)
    p_high, p_low = (F.get(F.lit(halves), k) for halves in (_HIGH, _LOW))
    p_high, p_low = F.coalesce(p_high, power), F.coalesce(p_low, F.lit(0.0))
    high, low, product = _high(a), a - _high(a), a * power
    error = (high * p_high - product) + high * p_low + low * p_high + low * p_low
    return F.when(k >= 0, (product - tie) + error >= 0).otherwise(a >= tie * F.pow(F.lit(10.0), -k))


def _measured(x: Column) -> Column:
    """The value with its exponent."""
    return F.struct(x.alias("x"), F.floor(F.log10(F.abs(x))).cast("int").alias("e"))


def _scaled(v: Column) -> Column:
    """The magnitude moved to between 10 and 100."""
    k, a = 1 - v["e"], F.abs(v["x"])
    scaled = F.when(k >= 0, a * F.pow(F.lit(10.0), k)).otherwise(a / F.pow(F.lit(10.0), -k))
    return F.struct(v["x"].alias("x"), v["e"].alias("e"), scaled.alias("scaled"))


def _rounded(v: Column) -> Column:
    """The two digits, or 100."""
    whole = F.floor(v["scaled"])
    tie = whole + F.lit(0.5)
    up = F.when(F.abs(v["scaled"] - tie) > _NEAR, v["scaled"] > tie).otherwise(
        _not_below(F.abs(v["x"]), 1 - v["e"], tie))
    return F.struct(v["x"].alias("x"), v["e"].alias("e"), (whole + up.cast("int")).cast("string").alias("n"))


def _text(v: Column) -> Column:
    n = v["n"]
    e = F.when(F.length(n) == 3, v["e"] + 1).otherwise(v["e"])
    two, pointed = F.substring(n, 1, 2), F.concat(F.substring(n, 1, 1), F.lit("."), F.substring(n, 2, 1))
    body = (F.when((e <= -1) & (e >= -6), F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), two))
            .when(e == 0, pointed).when(e == 1, two)
            .otherwise(F.concat(pointed, F.when(e < 0, "e-").otherwise("e+"), F.abs(e).cast("string"))))
    return F.when(v["x"] == 0, "0.0").when(v["x"] < 0, F.concat(F.lit("-"), body)).otherwise(body)


def two_significant_texts(values: Column) -> Column:
    """The texts of an array of doubles; a null value stays null."""
    for step in (_measured, _scaled, _rounded, _text):
        values = F.transform(values, step)
    return values
