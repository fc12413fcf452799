import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tallyfold.llm import queries
from tallyfold.llm.language_model import Settings, train
from tallyfold.llm.log_bilinear import LogBilinearNetwork
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def compute_base_scores(training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        frequencies = [counts.get(token, 0) for token in tokenize(text)]
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), sum(
            math.log10((count + 1) / total) for count in frequencies
        )


def assert_base_scores(scored_df, expected):
    actual, expected = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score"
    ), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )


def make_random_network(context_size: int = 2) -> LogBilinearNetwork:
    network = LogBilinearNetwork.untrained(
        np.full(6, 1 / 6), context_size, dimensions=3, seed=0
    )
    return network.viewing(np.random.default_rng(0).normal(size=len(network.flat())))


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(80):
        state = (3 * state + rng.choice([1, 2])) % 31
        words.append(f"w{state}")
    return " ".join(words)


@pytest.mark.parametrize("context", [1, 2, 4])
def test_batched_probabilities_match_per_token_softmax(context):
    network = make_random_network(context)
    sequences = [[3, 1, 3, 1, 5, 0], [0], [2, 0]]
    expected = []
    for sequence in sequences:
        for position, symbol in enumerate(sequence):
            context_symbols = [*reversed(sequence[:position]), *[0] * context][:context]
            logits = (
                network.outputs
                @ (network.inputs[context_symbols].ravel() @ network.positions)
                + network.biases
            )
            expected.append(logits[symbol] - np.log(np.exp(logits).sum()))
    assert network.log_probabilities(
        np.concatenate(sequences), np.array([0, 6, 7, 9])
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences_of_nce_loss():
    network = make_random_network()
    log_noise = np.log(np.full(6, 3 / 6))
    contexts = np.array([[1, 2], [2, 2], [0, 1]])
    targets = np.array([3, 3, 1])
    noise_samples = np.array([1, 4, 4])

    def compute_loss(params):
        inputs, positions, outputs, biases = network.viewing(params)
        logits = (
            inputs[contexts].reshape(3, -1) @ positions @ outputs.T + biases - log_noise
        )
        return (
            np.logaddexp(0, -logits[range(3), targets]).sum()
            + np.logaddexp(0, logits[:, noise_samples]).sum()
        ) / 3

    params = network.flat()
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert network.gradient(
        contexts, targets, noise_samples, log_noise
    ).flat() == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_learns_word_order_regardless_of_partitioning(spark):
    train_df = create_documents_df(
        spark, [(seed, generate_markov_text(seed)) for seed in range(300)]
    )
    shuffled_text = " ".join(
        random.Random(0).sample(generate_markov_text(999).split(), 80)
    )
    test_df = create_documents_df(
        spark, [(1, generate_markov_text(999)), (2, shuffled_text)]
    )
    settings = Settings(task_tokens=2_000)
    ordered_row, shuffled_row = (
        train(train_df, settings).score(test_df).orderBy("doc_id").collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 3 * ordered_row.score < 0
    repartitioned_row = (
        train(train_df.repartition(3), settings)
        .score(test_df)
        .orderBy("doc_id")
        .first()
    )
    assert repartitioned_row.score == pytest.approx(ordered_row.score, rel=1e-6)


def test_vocabulary_and_oov_probabilities_sum_to_one(spark):
    model = train(
        create_documents_df(spark, [(1, "a b a c d d e")]),
        Settings(own_symbols=2, shared_symbols=1, common_words=3),
    )
    model = model._replace(
        network=model.network._replace(outputs=0 * model.network.outputs)
    )
    eos_row, *word_rows = collect_sorted_rows(
        model.score(create_documents_df(spark, enumerate(["", *"abcde", "unseen"]))),
        "doc_id",
        "score",
    )
    symbol_probs = np.exp(model.network.biases) / np.exp(model.network.biases).sum()
    reserved_oov_mass = (symbol_probs / model.masses)[1:3].sum()
    assert 10 ** eos_row[1] + sum(
        10 ** (score - eos_row[1]) for _, score in word_rows
    ) + reserved_oov_mass == pytest.approx(1)


@pytest.mark.parametrize("common_words", [20, 2**18])
def test_edge_case_base_scores_are_exact_with_broadcast_or_joined_counts(
    odd_documents, common_words
):
    model = train(
        odd_documents.where("doc_id > 5"),
        Settings(own_symbols=20, common_words=common_words),
    )
    scored_df = model.score(odd_documents)
    training_texts = [text for doc_id, text in edge_case_rows() if (doc_id or 0) > 5]
    assert_base_scores(scored_df, compute_base_scores(training_texts, edge_case_rows()))
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_query_beats_unigram_baseline_on_held_out_documents(
    spark, medium_folder, stored_texts
):
    training_texts = [
        text for doc_id, text in stored_texts if crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored_df = queries.language_scores(spark, medium_folder)
    assert_base_scores(scored_df, compute_base_scores(training_texts, stored_texts))
    held_out = scored_df.where("held_out").collect()
    assert len(held_out) == len(stored_texts) - len(training_texts)
    assert held_out[0].train_tokens == sum(
        len(tokenize(text)) for text in training_texts
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_empty_tables(odd_documents, no_documents):
    model = train(no_documents)
    assert model.score(no_documents).count() == 0
    assert_base_scores(
        model.score(odd_documents), compute_base_scores([], edge_case_rows())
    )
