"""What each user's profile said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import PROFILE_FORM_FIELDS
from .profiles import validate_submissions
from .reshape import latest_per_key


def profile_history(people: DataFrame, raw_submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(versions, rejected)``: one row per user and version of the form fields, and the forms that failed.

    A user's history starts with the stored profile, whose ``valid_from`` is
    null, and goes on with the accepted forms by time; of forms sent at the same
    time the one with the largest ``update_id`` counts.  A form that changes
    nothing opens no version.  The current version has a null ``valid_to``.
    """
    accepted, rejected = validate_submissions(raw_submissions)
    forms = latest_per_key(accepted, ["uno", "submitted_at"], ["update_id"])
    stored = people.withColumn("submitted_at", F.lit(None).cast("timestamp"))
    columns = ["uno", "submitted_at", *PROFILE_FORM_FIELDS]
    by_time = Window.partitionBy("uno").orderBy(F.col("submitted_at").asc_nulls_first())
    profiles = (stored.select(columns).union(forms.select(columns))
                .withColumn("said", F.struct(*PROFILE_FORM_FIELDS))
                .withColumn("before", F.lag("said").over(by_time)))
    versions = profiles.where(~F.col("said").eqNullSafe(F.col("before"))).select(
        "uno", F.row_number().over(by_time).alias("version"), F.col("submitted_at").alias("valid_from"),
        F.lead("submitted_at").over(by_time).alias("valid_to"), *PROFILE_FORM_FIELDS)
    return versions, rejected
