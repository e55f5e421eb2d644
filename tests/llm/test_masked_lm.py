"""Tests for the masked language model: normalisation, gradients and bidirectional context."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.kernels.window_network import NetworkSettings, WindowNetwork
from ebbwatch.llm.kernels.words import hash_words
from ebbwatch.llm.masked_lm import train_masked_model
from tests.llm import corpus
from tests.llm.corpus import documents

WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture
def network():
    return WindowNetwork(NetworkSettings(), hash_words(WORDS), np.arange(301, 0, -1))


@pytest.fixture
def weights(network):
    return (
        np.random.default_rng(0)
        .normal(0, 0.3, len(network.first_weights()))
        .astype(np.float32)
    )


def test_token_probabilities_sum_to_one(network, weights):
    tokens = network.tokens(pa.array([f"w1 w2 {word} w3" for word in [*WORDS, "rare"]]))
    assert np.exp(
        network.log_probabilities(weights, tokens)[2::4]
    ).sum() == pytest.approx(1, 1e-4)


def test_context_does_not_cross_document_boundaries(network, weights):
    single = network.log_probabilities(weights, network.tokens(pa.array(["w5 w6"])))
    batch = network.log_probabilities(
        weights, network.tokens(pa.array(["w1", "w5 w6", "", "w2"]))
    )
    assert batch[1:3] == pytest.approx(single, 1e-5)


def test_embedding_update_matches_numerical_gradient(network, weights):
    texts = pa.array(["w0 w1 w0 w250 rare"])
    delta = np.zeros_like(weights)
    index = NetworkSettings().embedding_size
    delta[index] = 0.01
    f_plus, f_minus = (
        network.log_probabilities(perturbed, network.tokens(texts)).sum()
        for perturbed in (weights + delta, weights - delta)
    )
    step = network.trained(weights, [texts])[0][index] - weights[index]
    assert step == pytest.approx(
        NetworkSettings().embedding_rate * (f_plus - f_minus) / 0.02, 0.02
    )


@pytest.mark.parametrize("cues_have_ids", [True, False])
def test_words_outside_context_vocabulary_predict_neighbours(cues_have_ids):
    words = ["yes", "no", *["cue0", "cue1"] * cues_have_ids]
    settings = NetworkSettings(context_words=2)
    network = WindowNetwork(settings, hash_words(words), np.ones(len(words) + 1))
    texts = pa.array(["cue0 yes", "cue1 no"] * 50)
    weights, _ = network.trained(network.first_weights(), [texts] * 200)
    assert (
        np.exp(network.log_probabilities(weights, network.tokens(texts))[1::2]).min()
        > 0.9
    )


def test_untrained_model_matches_unigram_model_including_out_of_vocabulary_words(spark):
    rng = random.Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(rng, n) for n in (5, 50, 200_000)),
        "The",
        "The",
    ]
    docs = corpus.with_clashing_columns(
        documents(spark, ((None, text) for text in texts))
    )
    model = train_masked_model(docs, NetworkSettings(output_words=20), epochs=0)
    tokens = [
        corpus.split_words((text or "").encode().lower().decode()) for text in texts
    ]
    counts = Counter(word for doc_tokens in tokens for word in doc_tokens)
    total = counts.total() + 1
    expected = [
        sum(math.log(counts[word] / total) for word in doc_tokens)
        for doc_tokens in tokens
    ]
    rows = model.score(docs).collect()
    assert sorted(row.log_likelihood for row in rows) == pytest.approx(
        sorted(expected), 1e-5
    )
    assert sorted(row.n_tokens for row in rows) == sorted(map(len, tokens))
    assert all((row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in rows)


def test_training_uses_bidirectional_context(spark):
    # Predicting an opening word requires right context; a closing word requires left context.
    rng = random.Random(2)

    def make_pairs(count):
        return " ".join(f"open{n} close{n}" for n in rng.choices(range(20), k=count))

    model = train_masked_model(
        documents(spark, ((n, make_pairs(400)) for n in range(1500))), syncs=2
    )
    ordered = make_pairs(100)
    shuffled = " ".join(rng.sample(ordered.split(), 200))
    scored = model.score(
        documents(spark, [(1, ordered), (2, shuffled), (3, "unseen")])
    ).collect()
    perplexity = {row.doc_id: row.pseudo_perplexity for row in scored}
    # With unidirectional context, every second word would have 20 equally likely candidates.
    assert perplexity[1] < 0.5 * math.sqrt(20) and perplexity[2] > 40
    assert math.isfinite(perplexity[3])


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert train_masked_model(docs, syncs=1).score(docs).collect() == []
