"""Reshaping helpers: wide columns to long rows and per-group ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: list[str], cols, name: str = "feature",
            value: str = "value", drop_nulls: bool = False) -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., name, value)`` rows, in column order."""
    long = df.unpivot(ids, list(cols), name, value)
    return long.where(F.col(value).isNotNull()) if drop_nulls else long


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    ``order`` must end with a unique key so ranks are repeatable.  The literal
    bound lets Spark cut each group before the shuffle (window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (which ends with a unique key)."""
    return top_k_per_group(df, keys, order, 1, "__first").drop("__first")


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key with the largest ``order_cols`` tuple.

    Written as a ``max_by`` aggregate rather than a window, so rows are
    combined map-side before the shuffle and a hot key costs one row per
    task instead of one partition holding all of its rows.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("__row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("__row")[c].alias(c) for c in others])
