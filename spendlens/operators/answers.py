"""Types predicted from questionnaire answers.

Each of a user's answers is a feature, named by its question and choice, of
the same naive Bayes model that predicts spend types; users who declared a
type are its examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.types import clean_code
from . import bayes

QUESTIONS = tuple(f"no_{i}" for i in range(1, 16))
CHOICES = range(4)


def declared_answers(answers: DataFrame, people: DataFrame) -> DataFrame:
    """Users with at least one answer: ``uno``, the ``declared`` type and the answers.

    Choices outside 0 to 3 are skipped questions, as null ones are.
    """
    given = answers.select("uno", *[F.when(F.col(q).between(CHOICES[0], CHOICES[-1]), F.col(q)).alias(q) for q in QUESTIONS])
    given = given.where(F.coalesce(*QUESTIONS).isNotNull())
    declared = people.select("uno", clean_code(F.col("u_mbti")).alias("declared"))
    return given.join(declared, "uno", "left").select("uno", "declared", *QUESTIONS)


def count_answers(examples: DataFrame) -> bayes.NBCounts:
    """Model counts of users with a declared type."""
    known = examples.where(F.col("declared").isNotNull()).withColumnRenamed("declared", "label")
    named = F.array_compact(F.array(*[F.concat(F.lit(f"{q}="), F.col(q)) for q in QUESTIONS]))
    weights = (known.select("label", F.explode(named).alias("feature"))
               .groupBy("label", "feature").agg(F.count("*").cast("double").alias("weight")))
    return bayes.NBCounts(weights, known.groupBy("label").agg(F.count("*").alias("n_examples")))


def types_from_answers(answers: DataFrame, people: DataFrame) -> DataFrame:
    """``(uno, declared, predicted)`` for each user with an answer; no rows without any example.

    A question adds to a label's score by a look-up of the choice, so the
    prediction needs neither a join nor a shuffle.
    """
    users = declared_answers(answers, people)
    terms = bayes.model_terms(bayes.fit(count_answers(users)), [f"{q}={c}" for q in QUESTIONS for c in CHOICES])
    if not terms:
        return users.select("uno", "declared", F.lit(None).cast("string").alias("predicted")).where(F.lit(False))
    scores = {}
    for label, (prior, lls) in terms.items():
        scores[label] = F.lit(prior)
        for q in QUESTIONS:
            by_choice = F.array(*[F.lit(float(lls.get(f"{q}={c}", 0.0))) for c in CHOICES])
            scores[label] = scores[label] + F.coalesce(F.get(by_choice, F.col(q)), F.lit(0.0))
    return users.select("uno", "declared", bayes.best_label(scores)["label"].alias("predicted"))
