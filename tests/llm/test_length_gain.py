"""A long text's strongest passage is higher by chance, which toxicity scores must not take for toxicity."""

import math

import numpy as np
import pytest

from spendlens.llm.toxicity import length_gain, score_toxicity

JUDGED = "doc_id bigint, label int, evidence double, passages bigint"


def test_gain_is_learned_from_ordinary_texts(spark):
    ordinary = [(n, 0, 1 + 0.5 * math.log(n), n) for n in (1, 10, 100, 1000)]
    toxic = [(n + 5000, 1, 9.0, n) for n in (1, 1000)]
    assert length_gain(spark.createDataFrame(ordinary + toxic, JUDGED)) == pytest.approx(0.5)


@pytest.mark.parametrize("rows", [[], [(1, 0, 2.0, 7)], [(1, 0, 2.0, 7), (2, 0, 1.0, 90)], [(1, 1, 2.0, 7)]])
def test_no_gain_without_a_rise_to_learn_from(spark, rows):
    assert length_gain(spark.createDataFrame(rows, JUDGED)) == 0


def test_long_ordinary_texts_raise_no_more_alarms_than_short_ones(spark):
    """The words are made up for the test; toxic texts hold a few that others hardly ever have."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abdegilmnorstu"), 6)) for _ in range(400)]
    rude = ["zzqrak", "vvoxxk", "qhwzzy"]
    docs, labels = [], []
    for n in range(900):
        length, toxic = (30, 600)[n // 6 % 2], n % 6 < 2
        text = list(rng.choice(words, length))
        if toxic:
            text[length // 2:length // 2 + 3] = rude
        docs.append((n, " ".join(text)))
        labels.append((n, int(toxic)))
    learn = spark.createDataFrame([row for row in labels if row[0] % 3], "doc_id bigint, toxic int")
    found = {r.doc_id: r.predicted for r in score_toxicity(spark.createDataFrame(docs, "doc_id bigint, text string"), learn).collect()}
    alarms = [sum(found[n] for n, toxic in labels if n % 3 == 0 and not toxic and n // 6 % 2 == long) for long in (0, 1)]
    assert alarms[1] <= alarms[0]
    assert all(found[n] for n, toxic in labels if n % 3 == 0 and toxic)
