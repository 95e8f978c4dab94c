"""Sources and sinks: round trips, strict reads, exports and generators."""

import os

import pytest
from pyspark.sql import functions as F

from oracle_compare import rows_of
from spendlens.operators import bayes, ratings
from spendlens.plans import documents, models, queries
from spendlens.sources import synth
from spendlens.sources.tables import read_table


def test_nb_document_round_trip(spark, small):
    accepted, _ = bayes.parse_examples(read_table(spark, small, "pay_examples"))
    counts = bayes.counts_from_prototypes(read_table(spark, small, "pay_prototypes")).union(
        bayes.counts_from_examples(accepted))
    back = models.nb_counts_from_document(documents.nb_model_document(counts))
    assert rows_of(back.weights.collect()) == rows_of(counts.weights.collect())
    assert rows_of(back.labels.collect()) == rows_of(counts.labels.collect())
    assert rows_of(bayes.fit(back).collect()) == rows_of(bayes.fit(counts).collect())


def test_cf_document_round_trip(spark, small, tmp_path):
    pairs = queries.type_pair_ratings(spark, small).select("source", "target", "rate")
    path = str(tmp_path / "cf_doc")
    documents.write_document(documents.cf_model_document(pairs), path)
    back, ranking = models.cf_pairs_from_document(models.read_documents(spark, path))
    assert rows_of(back.collect()) == rows_of(pairs.collect())
    want = ratings.popularity(pairs).select("target", "play", "rank")
    assert rows_of(ranking.collect()) == rows_of(want.collect())


def test_rating_lists_flatten_back(spark, small):
    pairs = queries.type_pair_ratings(spark, small).select("source", "target", "rate")
    flat = ratings.flatten_lists(ratings.rating_lists(pairs))
    assert rows_of(flat.collect()) == rows_of(pairs.collect())


def test_rating_upsert_equals_one_reduction(spark, small):
    raw = read_table(spark, small, "type_ratings")
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    valid, _ = ratings.clean_ratings(first)
    step = ratings.upsert_latest(ratings.latest_rater_ratings(valid), second)
    assert rows_of(ratings.pairs_from_latest(step).collect()) == rows_of(ratings.pair_ratings(raw).collect())


def test_generators_are_repeatable_and_bounded(spark):
    a = synth.generate_payments(spark, 5000, n_users=100, seed=1)
    b = synth.generate_payments(spark, 5000, n_users=100, seed=1).repartition(5)
    assert rows_of(a.collect()) == rows_of(b.collect())
    stats = a.agg(F.max("uno"), F.min("uno"), F.max("beauty"), F.max("shopping")).first()
    assert 0 <= stats[1] and stats[0] < 100 and stats[2] < 50000 and stats[3] < 10000
    answers = synth.generate_answers(spark, 10, 15, 4, seed=1)
    assert answers.count() == 10 and len(answers.columns) == 16


def test_model_tables_save_and_load(spark, small, tmp_path):
    model = queries.fit_spend_classifier(spark, small)
    models.save_model({"nb": model}, str(tmp_path / "m"))
    back = models.load_model(spark, str(tmp_path / "m"), ["nb"])["nb"]
    assert rows_of(back.collect()) == rows_of(model.collect())
