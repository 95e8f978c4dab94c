"""Explicit schemas of the service's tables; no read infers a schema."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ..functions.categories import CATEGORIES


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAY_HISTORY = _schema(("pay_id", LongType()), ("uno", LongType()),
                      ("paid_at", TimestampType()), ("ingested_at", TimestampType()),
                      *[(c, LongType()) for c in CATEGORIES])

PERSON_INFO = _schema(("uno", LongType()), ("is_lessor", IntegerType()), ("u_mbti", StringType()),
                      ("favor_place_category", IntegerType()), ("favor_subway", StringType()),
                      ("favor_price_low", LongType()), ("favor_price_high", LongType()),
                      ("favor_price_method", IntegerType()), ("job_category", IntegerType()),
                      ("pay_mbti", StringType()), ("pay_tendency", StringType()))

PROFILE_FORM_FIELDS = ("is_lessor", "u_mbti", "favor_place_category", "favor_subway",
                       "favor_price_low", "favor_price_high", "favor_price_method", "job_category")

PROFILE_UPDATES = _schema(("update_id", LongType()), ("uno", LongType()),
                          ("submitted_at", TimestampType()),
                          *[(c, StringType()) for c in PROFILE_FORM_FIELDS])

PLACE = _schema(("place_id", LongType()), ("uno", LongType()), ("place_name", StringType()),
                ("subway_1", StringType()), ("subway_2", StringType()), ("subway_3", StringType()),
                ("price_method", IntegerType()), ("price", LongType()))

PRODUCT = _schema(("prod_id", LongType()), ("prod_category", IntegerType()),
                  ("prod_name", StringType()), ("favor_job_category", IntegerType()),
                  ("price_str", StringType()), ("url", StringType()))

MBTI_DESC = _schema(("mbti", StringType()), ("description", StringType()))

PAY_PROTOTYPES = _schema(("mbti", StringType()), ("cat_1", StringType()),
                         ("cat_2", StringType()), ("cat_3", StringType()))

PAY_EXAMPLES = _schema(("example_id", LongType()), ("s_mbti", StringType()), ("d", StringType()),
                       ("labelled_at", TimestampType()))

TYPE_RATINGS = _schema(("rating_id", LongType()), ("rater_uno", LongType()),
                       ("source_mbti", StringType()), ("target_mbti", StringType()),
                       ("rate", DoubleType()), ("rated_at", TimestampType()))

BANK_RESPONSES = _schema(("response_id", LongType()), ("uno", LongType()), ("kind", StringType()),
                         ("fetched_at", TimestampType()), ("payload", StringType()))

# Headerless legacy rating file: source, target, rate.
RATING_CSV = _schema(("source_mbti", StringType()), ("target_mbti", StringType()),
                     ("rate", DoubleType()))

# Headerless legacy prototype file: label and three ranked categories.
PROTOTYPE_CSV = PAY_PROTOTYPES

SPEND_SHARES = _schema(("uno", LongType()), *[(c, DoubleType()) for c in CATEGORIES])

MBTI_ML = _schema(("s_mbti", StringType()), ("o_mbti", StringType()), ("rate", DoubleType()))

MBTI_ANSWERS = _schema(("uno", LongType()), *[(f"no_{i}", IntegerType()) for i in range(1, 16)])

PERSON = _schema(("uno", LongType()), ("id", StringType()), ("password_digest", StringType()))

SIGN_INS = _schema(("attempt_id", LongType()), ("id", StringType()), ("password_digest", StringType()),
                   ("attempted_at", TimestampType()))

TABLES = {
    "person": PERSON,
    "sign_ins": SIGN_INS,
    "mbti_answers": MBTI_ANSWERS,
    "pay_history": PAY_HISTORY,
    "person_info": PERSON_INFO,
    "profile_updates": PROFILE_UPDATES,
    "place": PLACE,
    "product": PRODUCT,
    "mbti_desc": MBTI_DESC,
    "pay_prototypes": PAY_PROTOTYPES,
    "pay_examples": PAY_EXAMPLES,
    "type_ratings": TYPE_RATINGS,
    "bank_responses": BANK_RESPONSES,
}
