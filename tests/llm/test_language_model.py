import random
from collections import Counter
from math import log, log10
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_clashing_columns,
    words_of,
)
from tripframe.llm import queries
from tripframe.llm.gru import END, Network, NetworkShape, init_weights
from tripframe.llm.language_model import (
    TrainingSettings,
    fit_language_model,
    score_texts,
)

SMALL_SHAPE = NetworkShape(hidden=5, classes=2, class_words=3, rare_classes=4)


def random_network() -> Network:
    num_weights = len(init_weights(SMALL_SHAPE, np.ones(SMALL_SHAPE.symbols), 0))
    return Network(SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.7, num_weights))


def reference_log_likelihood(network: Network, symbols) -> float:
    """Compute the log-likelihood directly from the standard GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    params, total, previous = network.own, 0.0, END
    for symbol in symbols:
        if previous == END:
            state = np.zeros(SMALL_SHAPE.hidden)
        input_proj = (params.from_input @ [*params.embeddings[previous], 1]).reshape(
            3, -1
        )
        hidden_proj = (params.from_state @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        total += log_softmax(params.to_class @ [*state, 1])[network.class_of[symbol]]
        if symbol < SMALL_SHAPE.words:
            class_index, word_index = divmod(symbol, SMALL_SHAPE.class_words)
            total += log_softmax(params.to_word[class_index] @ [*state, 1])[word_index]
        previous = symbol
    return total


def test_hidden_state_persists_across_entire_text():
    network = random_network()
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, SMALL_SHAPE.symbols, size), END]
        for size in (0, 3, 9000, 40, 40, 700)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    actual = network.log_likelihoods(np.concatenate(texts), offsets)
    assert actual == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts], rel=1e-9
    )


def test_gradient_matches_finite_differences():
    network = random_network()
    targets = np.random.default_rng(2).integers(0, SMALL_SHAPE.symbols, (9, 2))
    targets[3, 0] = END
    inputs = np.vstack([[END, END], targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, np.zeros((SMALL_SHAPE.hidden, 2)))

    def perturbed_log_likelihood(delta: np.ndarray) -> float:
        perturbed = Network(SMALL_SHAPE, network.weights + delta)
        return sum(reference_log_likelihood(perturbed, seq) for seq in targets.T)

    expected = [
        (perturbed_log_likelihood(delta) - perturbed_log_likelihood(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_batched_float32_matches_unbatched_float64():
    network64 = random_network()
    targets = np.random.default_rng(3).integers(1, 10, (9, 300))
    network32 = Network(SMALL_SHAPE, network64.weights.astype(np.float32))
    actual = network32.log_likelihoods(targets.T.ravel(), np.arange(301) * 9)
    assert actual == pytest.approx(
        [reference_log_likelihood(network64, seq) for seq in targets.T], rel=1e-5
    )

    inputs = np.vstack([[END] * 300, targets[:-1]])
    state = np.zeros((SMALL_SHAPE.hidden, 300), np.float32)
    gradients = [
        network64.gradient(inputs[:, [i]], targets[:, [i]], state[:, [i]])[0]
        for i in range(300)
    ]
    assert network32.gradient(inputs, targets, state)[0] == pytest.approx(
        sum(gradients), rel=1e-4, abs=1e-3
    )


def test_next_symbol_probabilities_sum_to_one():
    network = random_network()
    texts = np.array(
        [[4, 7, next_symbol] for next_symbol in range(SMALL_SHAPE.symbols)]
    )
    log_probs = network.log_likelihoods(texts.ravel(), np.arange(len(texts) + 1) * 3)
    assert np.log(np.exp(log_probs).sum()) == pytest.approx(
        reference_log_likelihood(network, [4, 7])
    )


def test_counts_and_base_scores_are_exact_regardless_of_broadcast_limit(spark):
    rng = random.Random(0)
    words = [*random_words(0, 40), "É", "é", "x" * 100, "😀"]
    train_texts = [
        None,
        "",
        "A a\ta",
        *(" ".join(rng.choices(words, k=60)) for _ in range(20)),
    ]
    model = fit_language_model(
        documents(spark, train_texts), TrainingSettings(SMALL_SHAPE, portions=2)
    )
    texts = [*train_texts, "never seen a", " ".join(rng.choices(words, k=30_000))]
    rows = [*((i, text, None) for i, text in enumerate(texts)), (2, texts[2], None)]
    docs = with_clashing_columns(
        spark.createDataFrame([*rows, (None, "a", None)], DOCUMENT_SCHEMA)
    )

    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, _ in [(None, "a", None), *sorted(rows, key=lambda row: row[0])]:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        base_score = sum(
            log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                pytest.approx(base_score, rel=1e-10),
            )
        )

    broadcast_rows, joined_rows = (
        score_texts(docs, model, broadcast_words=limit).orderBy("doc_id").collect()
        for limit in (1000, 2)
    )
    assert [row[:4] for row in broadcast_rows] == expected
    assert [row[:4] for row in joined_rows] == expected
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in broadcast_rows], rel=1e-9
    )
    assert all(-np.inf < row.score < 0 for row in broadcast_rows)


def test_model_learns_word_order(spark):
    rng, words = random.Random(1), random_words(1, 30)
    texts = [
        " ".join((words * 5)[rng.randrange(30) :][:100]) + f" {i}" for i in range(300)
    ]
    model = fit_language_model(documents(spark, texts))
    eval_docs = documents(spark, [" ".join(words), " ".join(reversed(words))])
    forward, backward = score_texts(eval_docs, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > 0.5 * forward.base_score
        and backward.score < backward.base_score
    )


def test_equal_frequency_words_fill_vocabulary_and_model_learns_their_order(spark):
    words = [f"w{i:03}" for i in range(600)]
    model = fit_language_model(documents(spark, [" ".join(words)] * 100))
    assert model.words == ["", *words[: model.shape.words - 1]]
    eval_docs = documents(spark, [" ".join(words), " ".join(reversed(words))])
    forward, backward = score_texts(eval_docs, model).orderBy("doc_id").collect()
    assert forward.score > 0.8 * backward.score


def test_model_is_independent_of_partitioning_and_scores_match_reference(spark):
    rng, words = random.Random(2), random_words(2, 40)
    train_texts = [" ".join(rng.choices(words, range(40), k=50)) for _ in range(60)] + [
        "a copy"
    ] * 30
    settings = TrainingSettings(SMALL_SHAPE, portions=1, shard_tokens=500)
    model, repartitioned_model = (
        fit_language_model(documents(spark, train_texts).repartition(n), settings)
        for n in (1, 8)
    )
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and model.words == repartitioned_model.words
    )

    counts = Counter(word for text in train_texts for word in words_of(text))
    vocab = sorted(counts, key=lambda word: (-counts[word], word))[
        : SMALL_SHAPE.words - 1
    ]

    def to_symbol(word):
        rare_symbol = (
            SMALL_SHAPE.words + crc32(word[:2].encode()) % SMALL_SHAPE.rare_classes
        )
        return 1 + vocab.index(word) if word in vocab else rare_symbol

    def in_class_log_prob(word):
        class_counts = [
            count + 0.5
            for other, count in counts.items()
            if to_symbol(other) == to_symbol(word)
        ]
        return (
            0
            if word in vocab
            else log10((counts[word] + 0.5) / (sum(class_counts) + 0.5))
        )

    network = Network(SMALL_SHAPE, model.weights.astype(np.float64))
    texts = [None, "Never seen", *train_texts[:5]]
    expected = [
        reference_log_likelihood(network, [*map(to_symbol, tokens), END]) / log(10)
        + sum(map(in_class_log_prob, tokens))
        for tokens in map(words_of, texts)
    ]
    scored = score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-5)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(documents(spark, []), TrainingSettings(portions=1))
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(documents(spark, ["a b"]), model).collect()
    assert row[:4] == (0, 3, 0, pytest.approx(0)) and -np.inf < row.score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, samples):
    scored = queries.text_likelihoods(spark, str(samples / "sf0.01")).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 1) for row in scored)
    assert scored[0].train_tokens == sum(
        row.n_tokens for row in scored if not row.held_out
    )
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
    assert sum(row.score for row in held_out) > 0.96 * sum(
        row.base_score for row in held_out
    )
