"""Test the attention model's mathematical properties, and corpus scores against word counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import language_model
from ledgerloom.llm.attention import (
    AttentionModel,
    ModelConfig,
    Trainer,
    Windows,
    rough_exp,
)
from ledgerloom.llm.subwords import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    split_words,
)

TINY_SHAPE = ModelConfig(symbols=4, width=5, context=3, overlap=1)


def random_model(config):
    model = AttentionModel.untrained(config, np.ones(config.symbols), 0)
    return model.with_weights(
        np.random.default_rng(0).normal(0, 0.6, len(model.weights))
    )


def collect_scores(spark, rows, held_out):
    vocab_path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return language_model.score_documents(
        documents(spark, rows), held_out, vocab_path
    ).collect()


@pytest.mark.parametrize("overlap", [0, 1, 7])
def test_windows_count_every_token_once(overlap):
    lengths = np.arange(1, 40)
    token_ids = np.arange(lengths.sum())
    token_ids[np.cumsum(lengths) - 1] = -1
    windows = Windows.cut(
        token_ids, lengths, ModelConfig(context=8, overlap=7), overlap
    )
    assert list(windows.targets[windows.counted]) == list(token_ids)
    assert list(windows.inputs[:, overlap:][windows.counted]) == list(
        np.roll(token_ids, 1)
    )


def test_prefix_probabilities_sum_to_one():
    sequences = np.array([(*prefix, 0) for prefix in product(range(4), repeat=6)])
    log_probs = random_model(TINY_SHAPE).log_probabilities(
        sequences.ravel(), np.full(len(sequences), 7)
    )
    log_probs = log_probs.reshape(sequences.shape)
    assert np.exp(log_probs[:, :6].sum(axis=1)).sum() == pytest.approx(1)
    assert np.allclose(
        log_probs[:16, :4], log_probs[0, :4]
    ), "later symbols changed earlier scores"


def test_scores_are_independent_of_preceding_sequence():
    model = random_model(TINY_SHAPE)
    sequence = [1, 2, 3, 1, 0]
    packed_log_probs = model.log_probabilities(
        np.array([3, 2, 0, *sequence]), np.array([3, 5])
    )
    assert packed_log_probs[3:] == pytest.approx(
        model.log_probabilities(np.array(sequence), np.array([5]))
    )


def test_exp_approximation_is_within_tolerance():
    logits = np.linspace(-30, 30, 10_001, dtype=np.float32)
    assert np.exp(logits) == pytest.approx(rough_exp(logits.copy()), rel=0.035)


def test_gradient_matches_finite_differences():
    model = random_model(TINY_SHAPE)
    lengths = np.array([1, 9, 20])
    token_ids = np.random.default_rng(1).integers(4, size=30)

    def loss(weights):
        return -model.with_weights(weights).log_probabilities(token_ids, lengths).sum()

    steps = 1e-6 * np.eye(len(model.weights))
    expected = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    windows = Windows.cut(token_ids, lengths, TINY_SHAPE, TINY_SHAPE.overlap)
    assert model.gradient(windows) == pytest.approx(expected, abs=1e-5)


def test_attention_learns_dependencies_beyond_previous_token():
    config = ModelConfig(symbols=9, context=4, overlap=0)
    sequences = np.random.default_rng(0).integers(1, 9, (300_000, 4))
    sequences[:, 2], sequences[:, 3] = sequences[:, 0], 0
    model = AttentionModel.untrained(config, np.ones(9), seed=0)
    Trainer(model, 0.04, seed=0).learn(
        sequences[100:].ravel(), np.full(len(sequences) - 100, 4)
    )
    held_out_log_probs = model.log_probabilities(
        sequences[:100].ravel(), np.full(100, 4)
    ).reshape(100, 4)
    assert np.exp(held_out_log_probs[:, 2]).mean() > 0.8


def test_word_counts_are_exact_for_common_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_COMMON_WORDS", 50)
    texts = [
        " ".join(random_words(n, 40, 30) + random_words(n, 20)).title()
        for n in range(60)
    ]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "<|endoftext|> " * 30_000]
        ),
        (0, texts[0]),
    ]
    rows.append((None, texts[1]))

    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 3 == 1

    def tokenize(text):
        return [*split_words(text, lower=True), None]

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = collect_scores(spark, rows, col("doc_id") % 3 == 1)
    assert sorted_rows(row[:5] for row in scores) == sorted_rows(
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows)
    )
    for row in scores:
        tokens = tokenize(dict(rows)[row.doc_id])
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row.score < 0


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrase_groups = [
        ("the cat", "a dog", "my bird"),
        ("sat on", "ran to"),
        ("the mat", "a tree", "my bed"),
    ]
    texts = [
        " ".join(rng.choice(phrases) for phrases in phrase_groups * 100)
        for _ in range(400)
    ]
    shuffled = " ".join(rng.sample(texts[0].split(), 600))
    scores = collect_scores(
        spark, [(-1, shuffled), *enumerate(texts)], col("doc_id") <= 0
    )
    shuffled_row, original_row = sorted(scores)[:2]
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < 2 * original_row.score


def test_handles_empty_training_set_and_empty_corpus(spark):
    (row,) = collect_scores(spark, [(1, "two words")], lit(True))
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert row.score == pytest.approx(-row.n_subwords * math.log10(50_257), rel=1e-4)
    assert collect_scores(spark, [], lit(False)) == []
