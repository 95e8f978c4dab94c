"""Named queries over a table folder.

Each function takes a session and the folder holding the service's tables
(``<base>/<table>.parquet``) and returns a DataFrame.  They read only the
tables they need, with explicit schemas, and leave execution to the caller.
Streaming queries run their stream over the available files first, with
state and outputs in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import CATEGORIES
from ..functions.types import clean_code
from ..operators import answers, bayes, evaluation, payments
from ..operators import accounts, deciding, history, ratings
from ..session import materialize, run_dir
from ..sources.tables import read_table
from ..streaming import jobs as streams
from ..streaming import profiles as profile_streams
from . import documents


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# --- payments ---------------------------------------------------------------

def spend_profiles(spark, base):
    return payments.spend_profiles(_t(spark, base, "pay_history"))


def category_sums(spark, base):
    raw = _t(spark, base, "pay_history").where(F.col("uno").isNotNull())
    return payments.category_sums(payments.distinct_payments(raw))


def ingest_payments(spark, base):
    accepted, _ = payments.accept_payments(_t(spark, base, "pay_history"))
    return accepted


def payment_quality_report(spark, base):
    return payments.payment_quality_report(_t(spark, base, "pay_history"), _t(spark, base, "person_info"))


def late_payment_audit(spark, base):
    return payments.late_payments(_t(spark, base, "pay_history"))


def payments_without_profile(spark, base):
    return payments.payments_without_profile(_t(spark, base, "pay_history"), _t(spark, base, "person_info"))


def spend_features_long(spark, base):
    return payments.spend_features_long(spend_profiles(spark, base))


def top_spenders_per_category(spark, base):
    return payments.top_spenders(_t(spark, base, "pay_history"))


def category_spend_totals(spark, base):
    return payments.category_spend_totals(_t(spark, base, "pay_history"))


def monthly_spend_profiles(spark, base):
    return payments.monthly_spend_profiles(_t(spark, base, "pay_history"))


def spend_share_quantiles_approx(spark, base):
    return payments.share_quantiles(spend_profiles(spark, base))


def distinct_payers_approx(spark, base):
    return payments.distinct_payers_per_day(_t(spark, base, "pay_history"))


def payment_volume_by_month(spark, base):
    return payments.payment_volume_by_month(_t(spark, base, "pay_history"))


# --- ratings and affinities --------------------------------------------------

def type_pair_ratings(spark, base):
    return ratings.pair_ratings(_t(spark, base, "type_ratings"))


def _pairs(spark, base):
    """Pair ratings computed once: at most 16 x 16 rows, read by many steps."""
    return materialize(type_pair_ratings(spark, base))


def rating_holdout_split(spark, base):
    return ratings.split_holdout(type_pair_ratings(spark, base))


def type_popularity(spark, base):
    return ratings.popularity(type_pair_ratings(spark, base)).select(
        "target", "play", "n_sources", F.col("rank").cast("int"))


def rating_lists_by_source(spark, base):
    return ratings.rating_lists(type_pair_ratings(spark, base))


def asymmetric_type_pairs(spark, base):
    return ratings.asymmetric_pairs(type_pair_ratings(spark, base))


def clean_type_ratings(spark, base):
    valid, _ = ratings.clean_ratings(_t(spark, base, "type_ratings"))
    return valid


def rating_quality_report(spark, base):
    return ratings.rating_quality_report(_t(spark, base, "type_ratings"))


def export_cf_model_document(spark, base):
    return documents.cf_model_document(type_pair_ratings(spark, base))


# --- bank responses ---------------------------------------------------------


# --- spend-type classification -----------------------------------------------

def prototype_features(spark, base):
    return bayes.prototype_features(_t(spark, base, "pay_prototypes"))


def fit_spend_classifier(spark, base):
    return bayes.fit_prototypes(_t(spark, base, "pay_prototypes"))


def parse_example_features(spark, base):
    accepted, _ = bayes.parse_examples(_t(spark, base, "pay_examples"))
    return bayes.example_features_long(accepted)


def nb_update_batch(spark, base):
    accepted, _ = bayes.parse_examples(_t(spark, base, "pay_examples"))
    counts = bayes.counts_from_prototypes(_t(spark, base, "pay_prototypes"))
    return bayes.fit(counts.union(bayes.counts_from_examples(accepted)))


def classify_examples_eval(spark, base):
    accepted, _ = bayes.parse_examples(_t(spark, base, "pay_examples"))
    model = fit_spend_classifier(spark, base)
    scored = bayes.predict_wide(bayes.example_values(accepted), model, CATEGORIES, ["example_id", "label"])
    return (scored.groupBy("label")
            .agg(F.count("*").alias("n_examples"),
                 F.count_if(F.col("pay_mbti") == F.col("label")).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_examples")))


def deciding_payments(spark, base):
    return deciding.deciding_payments(_t(spark, base, "pay_history"), fit_spend_classifier(spark, base))


def types_from_answers(spark, base):
    return answers.types_from_answers(_t(spark, base, "mbti_answers"), _t(spark, base, "person_info"))


def export_nb_model_document(spark, base):
    accepted, _ = bayes.parse_examples(_t(spark, base, "pay_examples"))
    counts = bayes.counts_from_prototypes(_t(spark, base, "pay_prototypes"))
    return documents.nb_model_document(counts.union(bayes.counts_from_examples(accepted)))


# --- profiles -----------------------------------------------------------------


def profile_history(spark, base):
    versions, _ = history.profile_history(_t(spark, base, "person_info"), _t(spark, base, "profile_updates"))
    return versions


def match_sign_ins(spark, base):
    return accounts.match_sign_ins(_t(spark, base, "sign_ins"), _t(spark, base, "person"))


# --- places -------------------------------------------------------------------


# --- products -----------------------------------------------------------------


# --- streams ------------------------------------------------------------------

def spend_profiles_stream(spark, base):
    return streams.spend_profiles_stream(spark, base, run_dir(spark, "spend-profiles-stream"))


def daily_category_spend_stream(spark, base):
    daily, _ = streams.daily_category_spend_stream(spark, base, run_dir(spark, "daily-spend-stream"))
    return daily


def stream_late_records(spark, base):
    return streams.late_records_stream(spark, base, run_dir(spark, "late-records-stream"))


def cf_update_stream(spark, base):
    return streams.cf_update_stream(spark, base, run_dir(spark, "cf-update-stream"))


def nb_update_stream(spark, base):
    return streams.nb_update_stream(spark, base, run_dir(spark, "nb-update-stream"))


def profile_upsert_stream(spark, base):
    return profile_streams.profile_upsert_stream(spark, base, run_dir(spark, "profile-upsert-stream"))


def live_profile_table(spark, base):
    """Runs a stream, like the queries above."""
    return profile_streams.live_profile_table(spark, base, run_dir(spark, "live-profiles"))
