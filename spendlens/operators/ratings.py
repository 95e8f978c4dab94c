"""Type-to-type ratings: validation, per-pair reduction, split and popularity.

A rating says how well a source type gets on with a target type (1 to 5).
Ratings are directed.  A rater may rate the same pair many times; only the
latest valid rating of each rater counts, and a pair's rate is the mean over
its raters.  Pairs live in the 16 x 16 type grid, so everything after the
first reduction is small no matter how many raw ratings arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.types import clean_code

RATE_MIN = 1.0
RATE_MAX = 5.0
SPLIT_SEED = 42
HOLDOUT_THRESHOLD = "cccc"  # about 20% of md5 prefixes sort above this


def with_validity(raw: DataFrame) -> DataFrame:
    """Add cleaned ``source``/``target`` and the three validity flags."""
    rate = F.col("rate")
    return (raw.withColumn("source", clean_code(F.col("source_mbti")))
            .withColumn("target", clean_code(F.col("target_mbti")))
            .withColumn("invalid_source", F.col("source").isNull())
            .withColumn("invalid_target", F.col("target").isNull())
            .withColumn("invalid_rate", ~F.coalesce(~F.isnan(rate) & rate.between(RATE_MIN, RATE_MAX),
                                                    F.lit(False))))


def _reason() -> F.Column:
    return F.concat_ws(",", F.when(F.col("invalid_source"), F.lit("invalid_source")),
                       F.when(F.col("invalid_target"), F.lit("invalid_target")),
                       F.when(F.col("invalid_rate"), F.lit("invalid_rate")))


def clean_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: one row per distinct ``rating_id`` each.

    Valid rows carry the cleaned codes; quarantined rows keep the raw row and
    a comma-separated ``reason``.
    """
    checked = with_validity(raw.dropDuplicates(["rating_id"]))
    bad = F.col("invalid_source") | F.col("invalid_target") | F.col("invalid_rate")
    valid = checked.where(~bad).select("rating_id", "rater_uno", "source", "target", "rate",
                                       "rated_at")
    quarantined = checked.where(bad).select(*raw.columns, _reason().alias("reason"))
    return valid, quarantined


def latest_rater_ratings(valid: DataFrame) -> DataFrame:
    """Each rater's latest rating per pair (ties: larger ``rating_id``).

    Repeated deliveries of a rating are identical, so they need no separate
    deduplication; ``max_by`` combines rows map-side, so a prolific rater
    is no hot spot.
    """
    order = F.struct("rated_at", "rating_id")
    return (valid.groupBy("rater_uno", "source", "target")
            .agg(F.max_by("rate", order).alias("rate"), F.max(order).alias("version")))


def pair_ratings(raw: DataFrame) -> DataFrame:
    """One cleaned rating per ordered type pair: mean over raters and count."""
    checked = with_validity(raw)
    valid = checked.where(~(F.col("invalid_source") | F.col("invalid_target") | F.col("invalid_rate")))
    latest = latest_rater_ratings(valid)
    return pairs_from_latest(latest)


def pairs_from_latest(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("source", "target")
            .agg(F.avg("rate").alias("rate"), F.count("*").alias("n_raters")))


def rating_quality_report(raw: DataFrame) -> DataFrame:
    """Counts of repeated deliveries, invalid fields and superseded ratings.

    Ratings are read once and reduced to one row per rater and pair, valid
    ratings apart from invalid ones, from which all counts add up.
    """
    flags = ("invalid_source", "invalid_target", "invalid_rate")
    per_id = raw.groupBy("rating_id").agg(
        F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in raw.columns if c != "rating_id"])
    checked = with_validity(per_id).withColumn("valid", ~(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2])))
    per_pair = checked.groupBy("rater_uno", "source", "target", "valid").agg(
        F.sum(F.col("copies") - 1).alias("repeated_delivery"),
        *[F.count_if(flag).alias(flag) for flag in flags],
        F.when(F.col("valid"), F.count("*") - 1).otherwise(0).alias("superseded"))
    reasons = ("repeated_delivery", *flags, "superseded")
    totals = per_pair.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in reasons])
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in reasons])
    return totals.select(F.inline(rows))


def held_out(*keys: F.Column, seed: int = SPLIT_SEED) -> F.Column:
    """True for about a fifth of all keys: md5 of ``seed|key|...`` above the threshold."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *keys))
    return F.substring(digest, 1, 4) > F.lit(HOLDOUT_THRESHOLD)


def holdout_flag(source: str = "source", target: str = "target", seed: int = SPLIT_SEED) -> F.Column:
    """True when the pair is held out."""
    return held_out(F.col(source), F.col(target), seed=seed)


def split_holdout(pairs: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Pairs with ``is_test``: a repeatable, partition-independent 80/20 split."""
    return pairs.select("source", "target", "rate", holdout_flag(seed=seed).alias("is_test"))


def popularity(pairs: DataFrame) -> DataFrame:
    """Targets ranked by the sum of their pair rates (``play``).

    The ranking is global; it orders one row per target (at most the 16
    types here), after the per-target aggregate has been combined map-side.
    """
    per_target = pairs.groupBy("target").agg(F.sum("rate").alias("play"),
                                              F.count("*").alias("n_sources"))
    w = Window.orderBy(F.col("play").desc(), F.col("target").asc())
    return per_target.withColumn("rank", F.row_number().over(w))


def asymmetric_pairs(pairs: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Unordered type pairs whose two directions are rated differently."""
    ab = pairs.select(F.col("source").alias("a"), F.col("target").alias("b"),
                      F.col("rate").alias("rate_ab")).where(F.col("a") < F.col("b"))
    ba = pairs.select(F.col("target").alias("a"), F.col("source").alias("b"),
                      F.col("rate").alias("rate_ba"))
    joined = ab.join(ba, ["a", "b"])
    return (joined.where(F.abs(F.col("rate_ab") - F.col("rate_ba")) > tolerance)
            .select("a", "b", "rate_ab", "rate_ba",
                    (F.col("rate_ab") - F.col("rate_ba")).alias("diff")))


def rating_lists(pairs: DataFrame, by: str = "source", item: str = "target") -> DataFrame:
    """Each source's ratings as one list ordered by target (the saved-model shape).

    A list holds one entry per rated target, so its length is bounded by the
    number of types.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(item).alias(item), F.col("rate"))))
    return (pairs.groupBy(by).agg(entries.alias("items"))
            .withColumn("n_items", F.size("items").cast("bigint")))


def upsert_latest(current: DataFrame, raw: DataFrame) -> DataFrame:
    """Add raw ratings to a table of each rater's latest rating per pair.

    ``current`` has the columns of :func:`latest_rater_ratings`.  A rating
    older than the stored one, or a repeated ``rating_id``, changes nothing,
    so the result equals reducing all ratings at once.
    """
    valid, _ = clean_ratings(raw)
    fresh = latest_rater_ratings(valid)
    both = current.unionByName(fresh)
    return (both.groupBy("rater_uno", "source", "target")
            .agg(F.max_by("rate", "version").alias("rate"), F.max("version").alias("version")))


def flatten_lists(lists: DataFrame, by: str = "source", item: str = "target") -> DataFrame:
    """Per-source lists back to ``(source, target, rate)`` rows."""
    return lists.select(by, F.inline("items")).select(by, item, "rate")
