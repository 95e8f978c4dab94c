"""Payment records: deduplication, category sums, spend shares and reports.

A payment record is split over ten category amounts.  The same record may be
delivered more than once (identical copies sharing ``pay_id``), so every job
counts a ``pay_id`` once.  Because copies are identical, row filters are
applied before deduplication, where they reach the Parquet scan.  Deduplication shuffles on ``pay_id`` (high
cardinality, so evenly spread even when one user owns a large part of the
records); aggregates by user are then combined map-side before their own,
much smaller, shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import CATEGORIES, all_of, any_of, row_total
from ..functions.numbers import hours_between, utc_date, utc_month
from .reshape import to_long, top_k_per_group


# Payments that one task compares at most, on average; what it holds in memory grows with them.
TASK_PAYMENTS = 250_000


def distinct_payments(raw: DataFrame, key: str = "pay_id", task_rows: int = TASK_PAYMENTS,
                      rows: int | None = None) -> DataFrame:
    """One row per ``pay_id``; copies are identical, so any copy will do.

    Where the session's shuffle partitions would get more than ``task_rows``
    rows each, there are as many tasks as the rows need.  They are counted
    unless their number is given as ``rows``.
    """
    tasks = -(-(raw.count() if rows is None else rows) // task_rows)
    if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        raw = raw.repartition(tasks, key)
    return raw.dropDuplicates([key])


def accept_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered records into ``(accepted, quarantined)``.

    A record is accepted when ``uno`` and ``paid_at`` are present; accepted
    records are deduplicated.  Quarantined rows carry a ``reason``.
    """
    reason = (F.when(F.col("uno").isNull(), F.lit("null_uno"))
              .when(F.col("paid_at").isNull(), F.lit("null_paid_at")))
    tagged = raw.withColumn("reason", reason)
    accepted = distinct_payments(tagged.where(F.col("reason").isNull()).drop("reason"))
    quarantined = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantined


def category_sums(payments: DataFrame, by: list[str] | None = None, cols=CATEGORIES,
                  with_total: bool = True) -> DataFrame:
    """Per user (and extra ``by`` keys): the sum of each category and the total.

    ``payments`` must already hold one row per ``pay_id``.  ``sum`` skips
    nulls (null only when every amount is null); the total adds the sums
    with ``+``, so one null sum makes it null.
    """
    keys = ["uno"] + list(by or [])
    sums = (payments.where(F.col("uno").isNotNull())
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols]))
    return sums.withColumn("total", row_total(cols)) if with_total else sums


def shares_from_sums(sums: DataFrame, keys: list[str], cols=CATEGORIES) -> DataFrame:
    """Each sum divided by the total; all null when the total is null or 0."""
    total = row_total(cols)
    return sums.select(*keys, *[F.try_divide(F.col(c), total).cast("double").alias(c)
                                for c in cols])


def spend_shares(payments: DataFrame, cols=CATEGORIES) -> DataFrame:
    """Each user's share of spending per category: a ratio of sums."""
    return shares_from_sums(category_sums(payments, cols=cols, with_total=False), ["uno"], cols)


def spend_profiles(raw: DataFrame) -> DataFrame:
    """Delivered payment records to per-user category shares."""
    return spend_shares(distinct_payments(raw.where(F.col("uno").isNotNull())))


def monthly_spend_profiles(raw: DataFrame) -> DataFrame:
    """Shares per user and UTC calendar month of ``paid_at``."""
    payments = distinct_payments(raw.where(F.col("uno").isNotNull() & F.col("paid_at").isNotNull()))
    monthly = payments.withColumn("month", utc_month(F.col("paid_at")))
    sums = category_sums(monthly, by=["month"], with_total=False)
    return shares_from_sums(sums, ["uno", "month"])


def non_null_shares(shares: DataFrame) -> DataFrame:
    """Users whose shares are defined (they are all null or all set)."""
    return shares.where(F.col(CATEGORIES[0]).isNotNull())


def spend_features_long(shares: DataFrame) -> DataFrame:
    """``(uno, feature, value)`` rows for every non-null share."""
    return to_long(shares, ["uno"], CATEGORIES, "feature", "value", drop_nulls=True)


def top_spenders(raw: DataFrame, k: int = 10) -> DataFrame:
    """For each category, the ``k`` users with the largest sums."""
    sums = category_sums(distinct_payments(raw.where(F.col("uno").isNotNull())), with_total=False)
    long = to_long(sums, ["uno"], CATEGORIES, "category", "amount", drop_nulls=True)
    ranked = top_k_per_group(long, ["category"], [F.col("amount").desc(), F.col("uno").asc()], k)
    return ranked.select("category", F.col("rank").cast("int"), "uno", "amount")


def _wide_to_rows(row_df: DataFrame, prefix_map: dict[str, str]) -> DataFrame:
    """Turn a one-row frame of ``<prefix>_<category>`` columns into ten rows."""
    stacked = [F.struct(F.lit(c).alias("category"),
                        *[F.col(f"{p}_{c}").alias(name) for p, name in prefix_map.items()])
               for c in CATEGORIES]
    return row_df.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def category_spend_totals(raw: DataFrame) -> DataFrame:
    """Per category: total amount, payments above 0 and distinct paying users.

    Payments are read once and reduced to one row per user, with one more for
    those without a user; everything is added up from these rows.
    """
    per_user = distinct_payments(raw).groupBy("uno").agg(
        *[F.sum(c).alias(c) for c in CATEGORIES],
        *[F.count_if(F.col(c) > 0).alias(f"n_{c}") for c in CATEGORIES])
    totals = per_user.agg(
        *[F.sum(c).alias(f"amt_{c}") for c in CATEGORIES],
        *[F.coalesce(F.sum(f"n_{c}"), F.lit(0)).alias(f"np_{c}") for c in CATEGORIES],
        *[F.count_if(F.col("uno").isNotNull() & (F.col(f"n_{c}") > 0)).alias(f"nu_{c}") for c in CATEGORIES])
    return _wide_to_rows(totals, {"amt": "amount", "np": "n_payments", "nu": "n_payers"})


def share_quantiles(shares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each share, and counts.

    ``percentile_approx`` keeps a bounded sketch per category, merged across
    tasks; the rank error is at most 1/accuracy.
    """
    aggs = []
    for c in CATEGORIES:
        aggs.append(F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy).alias(f"q_{c}"))
        aggs.append(F.count(c).alias(f"n_{c}"))
    wide = shares.agg(*aggs)
    rows = _wide_to_rows(wide, {"q": "q", "n": "n_users"})
    return rows.select("category", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                       F.col("q")[2].alias("q99"), "n_users")


def distinct_payers_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog estimate of distinct payers, exact record count."""
    payments = (distinct_payments(raw.where(F.col("uno").isNotNull() & F.col("paid_at").isNotNull()))
                .withColumn("day", utc_date(F.col("paid_at"))))
    return payments.groupBy("day").agg(F.approx_count_distinct("uno", rsd).alias("payers"),
                                       F.count("*").alias("n_rows"))


def payment_volume_by_month(raw: DataFrame) -> DataFrame:
    """Per UTC month: records, distinct users and the sum of all amounts."""
    payments = distinct_payments(raw.where(F.col("paid_at").isNotNull()))
    amount = sum(F.coalesce(F.col(c), F.lit(0)) for c in CATEGORIES)
    return (payments.withColumn("month", utc_month(F.col("paid_at")))
            .groupBy("month").agg(F.count("*").alias("n_payments"),
                                  F.count_distinct("uno").alias("n_users"),
                                  F.sum(amount).alias("amount")))


def late_payments(raw: DataFrame, hours: float = 24.0) -> DataFrame:
    """Records that arrived more than ``hours`` after they were made.

    Copies of a record are identical, so only late ones need deduplication.
    """
    delay = hours_between(F.col("paid_at"), F.col("ingested_at"))
    return (distinct_payments(raw.where(delay > hours))
            .select("pay_id", "uno", "paid_at", "ingested_at", delay.alias("delay_hours")))


def payments_without_profile(raw: DataFrame, people: DataFrame) -> DataFrame:
    """Paying users with no profile row: their record count and first payment.

    Records are reduced to one row per user before the join, so the join
    sees no hot key.
    """
    per_user = (distinct_payments(raw.where(F.col("uno").isNotNull())).groupBy("uno")
                .agg(F.count("*").alias("n_payments"), F.min("paid_at").alias("first_paid_at")))
    return per_user.join(people.select("uno"), "uno", "left_anti")


QUALITY_REASONS = ("repeated_delivery", "null_uno", "null_paid_at", "unknown_user",
                   "null_amount", "negative_amount", "all_zero", "late")


def payment_quality_report(raw: DataFrame, people: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Counts of each data problem; every reason is present, even at 0.

    Records are collapsed by ``pay_id`` (keeping the copy count), then by
    user, before the one join with the profile keys.
    """
    flags = {
        "null_paid_at": F.col("paid_at").isNull(),
        "null_amount": any_of(CATEGORIES, lambda c: c.isNull()),
        "negative_amount": any_of(CATEGORIES, lambda c: c < 0),
        "all_zero": all_of(CATEGORIES, lambda c: c == 0),
        "late": F.coalesce(hours_between(F.col("paid_at"), F.col("ingested_at")) > late_hours,
                           F.lit(False)),
    }
    records = (raw.groupBy("pay_id")
               .agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in raw.columns
                                                     if c != "pay_id"]))
    per_user = records.groupBy("uno").agg(
        F.sum(F.col("copies") - 1).alias("repeated_delivery"),
        F.count("*").alias("records"),
        *[F.count_if(expr).alias(name) for name, expr in flags.items()])
    known = people.select("uno", F.lit(True).alias("known")).distinct()
    joined = per_user.join(known, "uno", "left")
    totals = joined.agg(
        F.sum("repeated_delivery").alias("repeated_delivery"),
        F.sum(F.when(F.col("uno").isNull(), F.col("records"))).alias("null_uno"),
        F.sum(F.when(F.col("uno").isNotNull() & F.col("known").isNull(), F.col("records")))
        .alias("unknown_user"),
        *[F.sum(name).alias(name) for name in flags])
    rows = F.array(*[F.struct(F.lit(r).alias("reason"),
                              F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("n"))
                     for r in QUALITY_REASONS])
    return totals.select(F.explode(rows).alias("r")).select("r.*")
