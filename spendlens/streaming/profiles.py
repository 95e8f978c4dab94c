"""The profile table, kept current by streams of profile forms and payments.

Both streams are one query with one checkpoint, so each micro-batch is a step
of the whole table, however forms and payments interleave.  The table has a row
for every user known from a profile, a form or a payment; users without
profile or accepted form are hidden from readers until they sign up, but their
payments count from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..functions.categories import CATEGORIES
from ..operators import bayes, classify, profiles
from ..session import materialize
from ..sources.schemas import PERSON_INFO, PROFILE_FORM_FIELDS, PROFILE_UPDATES
from ..sources.tables import read_table, stream_table
from . import changelog
from .jobs import SEEN, count_once
from .keyed import BUCKET_KEYS, KeyedTable

PREDICTED = ("pay_mbti", "pay_tendency")
# When a user's current form was sent, to tell newer ones.
FORM_VERSION = ("submitted_at", "update_id")
USERS = StructType([
    *PERSON_INFO.fields,
    *[StructField(f"stored_{c}", PERSON_INFO[c].dataType) for c in PREDICTED],
    *[PROFILE_UPDATES[c] for c in FORM_VERSION],
    *[StructField(c, LongType()) for c in CATEGORIES],
    StructField("has_profile", BooleanType())])


def profile_tables(spark: SparkSession, work: str, bucket_keys: int = BUCKET_KEYS) -> tuple[KeyedTable, KeyedTable]:
    """The tables of users and of the payment ids that are counted in them."""
    return (KeyedTable(spark, f"{work}/users", USERS, "uno", bucket_keys),
            KeyedTable(spark, f"{work}/seen_payments", SEEN, "pay_id", bucket_keys))


def current_profiles(spark: SparkSession, work: str) -> DataFrame:
    """The profile table as of the last finished micro-batch; streams may go on meanwhile."""
    users, _ = profile_tables(spark, work)
    return users.read().where("has_profile").select(*PERSON_INFO.names)


def start_users(people: DataFrame) -> DataFrame:
    """Stored profiles as rows of the table of users."""
    known = {**{f"stored_{c}": F.col(c) for c in PREDICTED}, **{c: F.col(c) for c in PERSON_INFO.names},
             "has_profile": F.lit(True)}
    return people.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USERS.fields])


def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


def apply_changes(users: DataFrame, forms: DataFrame, sums: DataFrame, model: DataFrame | None) -> DataFrame:
    """``users`` after each one's latest new form and the sums of their new payments.

    An older form never replaces a newer one.  Without a ``model`` predicted
    types and tendencies stay as they are stored.
    """
    new = (forms.select("uno", F.struct(*FORM_VERSION, *PROFILE_FORM_FIELDS).alias("form"))
           .join(sums.select("uno", F.struct(*CATEGORIES).alias("paid")), "uno", "full"))
    old = users.select("uno", F.struct(*[c for c in USERS.names if c != "uno"]).alias("old"))
    both = old.join(new, "uno", "full")
    version = [F.struct(*[F.col(f"{side}.{c}") for c in FORM_VERSION]) for side in ("form", "old")]
    newer = F.col("form").isNotNull() & (F.col("old.submitted_at").isNull() | (version[0] > version[1]))
    columns = {c: F.col(f"old.{c}") for c in USERS.names} | {"uno": F.col("uno")}
    columns |= {c: F.when(newer, F.col(f"form.{c}")).otherwise(F.col(f"old.{c}")) for c in (*FORM_VERSION, *PROFILE_FORM_FIELDS)}
    columns |= {c: _plus(F.col(f"old.{c}"), F.col(f"paid.{c}")) for c in CATEGORIES}
    columns |= {c: F.col(f"old.stored_{c}") for c in PREDICTED}
    columns["has_profile"] = F.coalesce("old.has_profile", F.lit(False)) | F.col("form").isNotNull()
    merged = both.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in USERS.fields])
    return merged if model is None else classify.classify_from_sums(merged, model)


def profile_handler(spark: SparkSession, work: str, model: DataFrame | None, bucket_keys: int = BUCKET_KEYS):
    """The micro-batch step: rows hold a ``form`` or a ``payment``.

    Rejected forms go to ``profile_quarantine`` with the failing field.
    Payments whose id was counted in an earlier batch are left out.  The batch is
    read once and kept, with the columns that are needed, until it is done.
    """
    users, seen = profile_tables(spark, work, bucket_keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("form", *[f"payment.{c}" for c in ("pay_id", "uno", *CATEGORIES)]).persist()
        accepted, rejected = profiles.validate_submissions(rows.where("form is not null").select("form.*"))
        changelog.write_batch(rejected, f"{work}/profile_quarantine", batch_id)
        forms = profiles.latest_submissions(accepted).persist()

        def count(fresh: DataFrame) -> None:
            sums = fresh.groupBy("uno").agg(*[F.sum(c).alias(c) for c in CATEGORIES]).persist()
            old, touched = users.near(forms.select("uno").union(sums.select("uno")), batch_id)
            users.publish(apply_changes(old, forms, sums, model), touched, batch_id)
            sums.unpersist()

        count_once(seen, rows.where("uno is not null").drop("form"), batch_id, count)
        forms.unpersist()
        rows.unpersist()

    return handle


def _maintain(spark: SparkSession, base: str, work: str, with_payments: bool, available_now: bool,
              bucket_keys: int) -> DataFrame:
    forms, payments = (stream_table(spark, base, t) for t in ("profile_updates", "pay_history"))
    rows = [F.struct(*table.columns).alias(name) for name, table in (("form", forms), ("payment", payments))]
    nothing = [F.lit(None).cast(table.select(row).schema[0].dataType).alias(name)
               for name, table, row in zip(("form", "payment"), (forms, payments), rows)]
    events, model = forms.select(rows[0], nothing[1]), None
    if with_payments:
        events = events.union(payments.select(nothing[0], rows[1]))
        model = materialize(bayes.fit_prototypes(read_table(spark, base, "pay_prototypes")))
    users, _ = profile_tables(spark, work, bucket_keys)
    if not users.exists():  # the state before the first batch, which has number 0
        people = start_users(read_table(spark, base, "person_info"))
        users.publish(people, [], -1)
    writer = (events.writeStream.option("checkpointLocation", f"{work}/checkpoints/profiles")
              .foreachBatch(profile_handler(spark, work, model, bucket_keys)))
    changelog.run_to_end((writer.trigger(availableNow=True) if available_now else writer).start())
    return current_profiles(spark, work)


def profile_upsert_stream(spark: SparkSession, base: str, work: str, available_now: bool = True,
                          bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Apply profile forms to the profile table as they arrive; returns the table.

    The latest accepted form of a user wins, whatever the order of arrival.
    :func:`current_profiles` reads the table at any time.
    """
    return _maintain(spark, base, work, False, available_now, bucket_keys)


def live_profile_table(spark: SparkSession, base: str, work: str, available_now: bool = True,
                       bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Keep the profile table current from forms and payments; returns the table.

    Besides forms, each user's spend type and tendency follow from all payments
    so far, also from those made before the user signed up.  Payments alone add
    no profile, and a payment delivered again counts once.
    """
    return _maintain(spark, base, work, True, available_now, bucket_keys)
