"""The pairwise identity against a double loop, and accuracy on documents it never saw."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookloom.llm.quality_model import FACTORS, N_STRUCTURE, WORD_FEATURES, FactorisationMachine, classify, keep_good_documents


def test_margin_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    width = N_STRUCTURE + WORD_FEATURES
    model = FactorisationMachine(0.3, rng.normal(size=width), rng.normal(size=(width, FACTORS)), np.zeros(N_STRUCTURE), np.ones(N_STRUCTURE))
    at, values = rng.choice(width, 20, replace=False), rng.normal(size=20)
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * values[i] * values[j] for i in range(20) for j in range(i))
    expected = 0.3 + model.weights[at] @ values + pairs
    assert model.margins(at, values, np.zeros(1, int))[0][0] == pytest.approx(expected)


@pytest.fixture
def labelled(spark, documents):
    """Made-up texts: sentences of common words are good, shouted or symbol-laden ones are not."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        words = [rng.choice("the of and water stone river light under carry old house".split()) for _ in range(rng.randrange(20, 90))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words) + "." if good else " ".join(w.upper() + rng.choice(["!!", "***"]) for w in words)))
        labels.append((i, int(good), 0))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5002, " \n")]
    labels += [(5003, 1, 0), (None, 0, 0), (7, None, 0)]
    return documents(*rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_judged_right(labelled):
    docs, labels = labelled
    rows = classify(docs.withColumn("quality", F.lit("x")), labels)
    assert rows.count() == docs.count()
    assert rows.where("score IS NULL OR score NOT BETWEEN 0 AND 1 OR predicted <> int(score >= 0.7)").count() == 0
    tested = rows.where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id")
    assert tested.where("quality = predicted").count() >= 0.97 * tested.count() > 200


def test_stage_keeps_columns_and_works_without_labels(labelled):
    docs, labels = labelled
    extra = docs.withColumn("score", F.lit("own"))
    kept = keep_good_documents(extra, labels)
    assert kept.columns == extra.columns and 0 < kept.count() < extra.count()
    assert keep_good_documents(docs, labels.limit(0)).count() == docs.count()
    assert classify(docs.limit(0), labels).count() == 0
