"""Tests for the window network's probabilities, gradients and scores on held-out texts."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from cabinreel.llm import lm_scoring
from cabinreel.llm.inputs import read_input
from cabinreel.llm.lm_scoring import (
    TrainingSettings,
    build_vocabulary,
    score_documents,
    train_model,
)
from cabinreel.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

COUNTS = np.array([5, 90, 0, 40, 3, 3, 20, 1, 7])
SMALL_BATCHES = TrainingSettings(batch_tokens=256)


@pytest.fixture
def network():
    config = NetworkConfig(reach=2, embedding=3, hidden=4, classes=3)
    state_shape = WindowNetwork(COUNTS, config).state.shape
    return WindowNetwork(
        COUNTS, config, np.random.default_rng(1).normal(0, 0.7, state_shape)
    )


def generate_counting_text(seed, num_words=60):
    """Generate synthetic text of numbers that increase by 1 or 2 at each step, modulo 40."""
    rng = random.Random(seed)
    numbers = np.cumsum([seed, *rng.choices([1, 2], k=num_words - 1)])
    return " ".join(f"n{number % 40}" for number in numbers)


def test_probabilities_sum_to_one_and_depend_only_on_context_window(network):
    def center_token_probs(left, right):
        texts = np.array([[*left, token, *right] for token in range(len(COUNTS))])
        padded, positions = network.lay_out(texts.ravel(), np.full(len(texts), 7))
        return np.exp(network.log_probabilities(padded, positions[3::7]))

    probs = center_token_probs([1, 2, 3], [4, 5, 6])
    assert probs.sum() == pytest.approx(1)
    assert center_token_probs([8, 2, 3], [4, 5, 8]) == pytest.approx(probs)
    assert center_token_probs([1, 8, 3], [4, 5, 6]) != pytest.approx(probs)
    assert center_token_probs([1, 2, 3], [4, 8, 6]) != pytest.approx(probs)


def test_gradient_matches_finite_differences(network):
    batch = network.lay_out(
        np.random.default_rng(2).integers(0, 9, 30), np.array([1, 0, 29])
    )
    gradient = network.gradient(*batch)
    weights = network.state[0]
    baseline = network.log_probabilities(*batch).sum()
    for i in range(len(weights)):
        weights[i] += 1e-6
        slope = (baseline - network.log_probabilities(*batch).sum()) / 1e-6
        weights[i] -= 1e-6
        assert gradient[i] == pytest.approx(slope, abs=1e-3)


def test_vocabulary_counts_every_token(spark):
    texts = [generate_counting_text(seed) for seed in range(50)] + [
        "Zebra, zebra!!",
        None,
    ]
    vocabulary = build_vocabulary(documents(spark, enumerate(texts)), size=40)
    expected = Counter(" ".join(texts[:50]).split())
    assert vocabulary.counts[256:].tolist() == sorted(expected.values(), reverse=True)
    assert vocabulary.counts[list(b"z,!n")].tolist() == [2, 1, 1, 0]
    assert vocabulary.byte_pairs[list(b"za!"), list(b"e !")].tolist() == [2, 2, 1]


def test_hierarchical_averaging_matches_weighted_mean_of_all_tasks(spark):
    blocks_df = spark.range(1, 15, numPartitions=7).selectExpr(
        "id % 2 AS block", "id AS tokens", "array(float(id), float(1)) AS values"
    )
    averaged = (
        lm_scoring._average_blocks(blocks_df, tasks_per_team=3)
        .orderBy("block")
        .collect()
    )
    for row, ids in zip(averaged, (range(2, 15, 2), range(1, 15, 2)), strict=True):
        assert row.tokens == sum(ids)
        assert row["values"] == pytest.approx([np.average(ids, weights=ids), 1])


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_gibberish(spark):
    model = train_model(
        documents(spark, ((n, generate_counting_text(n)) for n in range(4000))),
        SMALL_BATCHES,
    )
    ordered_text = generate_counting_text(5001)
    texts = [
        ordered_text,
        " ".join(random.Random(1).sample(ordered_text.split(), 60)),
        generate_text(1, 60),
    ]
    scores_df = score_documents(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    ordered, shuffled, gibberish = (
        value for (value,) in collect_rows(scores_df, "pseudo_perplexity")
    )
    assert ordered < 2.5 and 40 < shuffled < gibberish


def test_trained_model_beats_frequency_baseline_on_held_out_documents(
    spark, medium_dir
):
    docs = read_input(spark, medium_dir)
    model = train_model(docs.filter("doc_id % 5 > 0"))

    def mean_log_likelihood(model):
        scores_df = score_documents(docs.filter("doc_id % 5 = 0"), model)
        return scores_df.selectExpr("sum(log_likelihood) / sum(n_tokens)").first()[0]

    assert (
        mean_log_likelihood(model)
        > mean_log_likelihood(replace(model, state=None)) + 0.3
    )


@pytest.mark.parametrize("is_trained", [True, False])
def test_edge_case_scores_are_finite_and_independent_of_adjacent_rows(
    spark, is_trained
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "one"),
        (None, "one"),
    ]
    docs = (
        with_conflicting_columns(documents(spark, rows))
        .withColumnRenamed("lang", "n_tokens")
        .coalesce(1)
    )
    model = train_model(docs if is_trained else docs.limit(0))
    scores_df = score_documents(docs, model)
    scores = collect_rows(scores_df, "n_tokens", "log_likelihood", "pseudo_perplexity")
    assert scores[:3] == [(0, 0.0, None)] * 3 and scores[-3][0] > 100_000
    assert all(
        -math.inf < total < 0 and perplexity > 1 for _, total, perplexity in scores[3:]
    )
    assert scores[-1] == pytest.approx(scores[-2]) and scores[-1] == pytest.approx(
        scores[4]
    )
    assert score_documents(docs.limit(0), model).isEmpty()
