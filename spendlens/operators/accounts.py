"""Sign-in attempts matched to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_sign_ins(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per attempt: who signed in, or why it failed.

    Address and digest are compared as stored, and null equals nothing.  An
    attempt that fits several accounts is the one with the smallest ``uno``.
    Accounts are reduced to one row per key before each join, so attempts are
    never repeated.  Guesses at one address differ in their digest and spread
    over the first join; the second carries no digests, and adaptive execution
    divides an address that fills a partition.
    """
    owners = (accounts.where(F.col("id").isNotNull() & F.col("password_digest").isNotNull())
              .groupBy("id", "password_digest").agg(F.min("uno").alias("uno")))
    known = accounts.where(F.col("id").isNotNull()).select("id").distinct().withColumn("known", F.lit(True))
    outcome = (F.when(F.col("uno").isNotNull(), "matched").when(F.col("known"), "wrong_password")
               .otherwise("unknown_id"))
    tried = attempts.join(owners, ["id", "password_digest"], "left").select("attempt_id", "attempted_at", "id", "uno")
    return tried.join(known, "id", "left").select("attempt_id", "attempted_at", outcome.alias("outcome"), "uno")
