"""Test the factorisation machine against its definition, and the classifier on held-out labels."""

import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import queries
from ledgerloom.llm.factorisation import FactorisationMachine, SparseRows
from ledgerloom.llm.quality import drop_low_quality, fit_quality_model
from ledgerloom.operators.frames import from_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return with_clashing_columns(from_rows(spark, rows, "doc_id bigint, quality int"))


def test_probabilities_and_gradient_match_pairwise_definition():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, (4, 6))
    values = rng.normal(size=6)
    rows = SparseRows(np.arange(6), values, np.array([6]))
    target = np.ones(1)

    def predict_reference(weights):
        pairs = combinations((weights[1:] * values).T, 2)
        return 1 / (
            1
            + np.exp(-weights[0] @ values - sum(left @ right for left, right in pairs))
        )

    model = FactorisationMachine(weights)
    assert model.probabilities(rows) == pytest.approx(predict_reference(weights))
    step = 1e-6 * rng.normal(size=weights.shape)
    loss_delta = (
        np.log(predict_reference(weights - step) / predict_reference(weights + step))
        / 2
    )
    assert (model.gradient(rows, target)[1] * step).sum() == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_feature_interactions_learn_xor():
    features = np.tile([[0, 2], [0, 3], [1, 2], [1, 3]], (50, 1))
    rows = SparseRows(features.ravel(), np.ones(400), np.full(200, 2))
    targets = features.sum(axis=1) % 2
    model = FactorisationMachine.fit(rows, targets, width=4, rank=2, seed=0)
    assert model.probabilities(rows) == pytest.approx(targets, abs=0.05)


def test_predicts_held_out_labels(spark, samples):
    scores = queries.quality_scores(spark, samples / "sf0.01").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(samples / "sf0.01" / "labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [n for n in range(50) if zlib.crc32(b"%d" % n) % 5 == 0]
    docs = documents(spark, [(n, "some words") for n in range(50)])
    model = queries.train_quality_model(
        docs, make_labels_df(spark, [(n, 0) for n in held_out_ids])
    )
    assert set(docs.select(model.score()).collect()) == {(0.5,)}


def test_model_uses_full_text_and_metadata_and_scores_edge_cases(spark):
    def make_text(seed, length=80):
        return " ".join(random_words(seed, length))

    cases = [
        (make_text, "web", 1),
        (lambda seed: f"BUY{seed}!! " * 80, "web", 0),
        (make_text, "farm", 0),
    ]
    rows = [(n, cases[n % 3][0](n), cases[n % 3][1]) for n in range(300)]
    edge_cases = [
        (None, make_text(1), None),
        rows[0],
        *((900 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    labels = [(n, cases[n % 3][2]) for n in range(240)] + [
        (None, 1),
        (0, None),
        (0, 1),
        (5000, 0),
    ]
    docs = documents(spark, rows + edge_cases)
    model = fit_quality_model(
        docs, make_labels_df(spark, labels), [col("source")], sample_size=200
    )

    assert all(0 <= score <= 1 for (score,) in docs.select(model.score()).collect())
    filtered_df = drop_low_quality(docs, model, 0.5)
    assert filtered_df.columns == docs.columns
    held_out = filtered_df.where(col("doc_id").between(240, 299)).collect()
    assert sorted(row.doc_id for row in held_out) == list(range(240, 300, 3))
    spam_suffix_df = documents(spark, [(1, make_text(1, 5000) + " BUY!!" * 200_000)])
    assert drop_low_quality(spam_suffix_df, model, 0.5).isEmpty()
