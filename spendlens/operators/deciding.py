"""Payments that alone decide a user's spend type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import CATEGORIES
from .classify import predict_spend_types
from .payments import category_sums, distinct_payments, shares_from_sums
from .scoring import with_types


def deciding_payments(raw: DataFrame, model: DataFrame) -> DataFrame:
    """Payments without which their user would have another spend type, or none.

    Every payment of every user with a type is left out once.  What remains is
    the user's sums less that payment, so the work is one pass over the payments
    however many a user has.  ``without_mbti`` is null if the other payments
    give no shares.
    """
    payments = distinct_payments(raw.where(F.col("uno").isNotNull()))
    amounts = payments.groupBy("uno").agg(*[F.sum(c).alias(f"sum_{c}") for c in CATEGORIES],
                                          *[F.count(c).alias(f"n_{c}") for c in CATEGORIES])
    types = predict_spend_types(shares_from_sums(category_sums(payments, with_total=False), ["uno"]), model)
    users = types.select("uno", "pay_mbti").join(amounts, "uno")
    # A sum is null where no amount is left, as in the sums of all payments.
    left = {c: F.when(F.col(f"n_{c}") > F.when(F.col(c).isNull(), 0).otherwise(1),
                      F.col(f"sum_{c}") - F.coalesce(c, F.lit(0))) for c in CATEGORIES}
    keys = ["pay_id", "uno", "pay_mbti"]
    # Scoring is most of the work, so a busy user's payments are spread before it.
    rest = payments.join(users, "uno").select(*keys, *[v.alias(c) for c, v in left.items()]).repartition("pay_id")
    shares = shares_from_sums(rest, keys).select(
        "pay_id", "uno", F.col("pay_mbti").alias("with_mbti"), F.col(CATEGORIES[0]).isNotNull().alias("defined"), *CATEGORIES)
    again = with_types(shares, model, ["pay_id", "uno", "with_mbti", "defined"])
    # The outcome goes through a generator, as a filter on the type itself would move below the scoring and repeat it.
    outcome = F.array(F.struct(F.when(F.col("defined"), F.col("pay_mbti")).alias("without_mbti")))
    return (again.select("pay_id", "uno", F.col("with_mbti").alias("pay_mbti"), F.inline(outcome))
            .where(~F.col("pay_mbti").eqNullSafe(F.col("without_mbti"))))
