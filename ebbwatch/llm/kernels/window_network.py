"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed to one hidden layer. The output is a hierarchical
softmax: a token id is predicted as base-16 digits, each conditioned on the preceding digits. This
gives an exact distribution over 65,536 ids with only 64 outputs. The softmaxes are weighted by
corpus counts, so the untrained network is the unigram model and training learns the effect of
context.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.words import LOWER_CASE_TABLE, Words, lookup_indices

RARE_ID = 0

# Embedding index for context positions outside the text.
_PADDING_ID = 0
_BASE = 16
_TOKENS_PER_STEP = 1024
# Standard Adam hyperparameters: beta1, beta2 and epsilon.
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        radius: Number of context tokens on each side.
        output_words: Number of most frequent words that get a dedicated id.
        context_words: Number of those words that also get a dedicated embedding.
        embedding_size: Embedding dimension.
        hidden_size: Hidden layer dimension.
        learning_rate: Adam learning rate for the dense layers.
        embedding_rate: SGD learning rate for the embeddings.
        seed: Random seed for weight initialisation and token shuffling.
        hashed_contexts: Number of hash buckets for words without a dedicated embedding.
    """

    radius: int = 2
    output_words: int = 65_535
    context_words: int = 8_192
    embedding_size: int = 12
    hidden_size: int = 32
    learning_rate: float = 0.005
    embedding_rate: float = 0.02
    seed: int = 0
    hashed_contexts: int = 65_536


class TokenBatch(NamedTuple):
    """Tokenised texts: each token's hash, id and context, and each text's token count."""

    hashes: np.ndarray
    ids: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray


class Layers(NamedTuple):
    """Per-layer views into a flat weight vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    bias: np.ndarray
    output: np.ndarray


class WindowNetwork:
    """Training and inference on a caller-supplied weight vector.

    Args:
        settings: Network architecture and training hyperparameters.
        vocab_hashes: Word hashes in descending frequency order, assigned ids starting at 1.
        counts: Corpus count of each id. The first entry is the total for all rare words.
    """

    def __init__(
        self, settings: NetworkSettings, vocab_hashes: np.ndarray, counts: np.ndarray
    ) -> None:
        self._settings = settings
        self._words = vocab_hashes
        self._first_hashed = min(settings.context_words, len(vocab_hashes)) + 1
        self._nodes, self._digits, self._shares = _build_digit_tree(counts)
        input_size = 2 * settings.radius * settings.embedding_size
        self._shapes = [
            (self._first_hashed + settings.hashed_contexts, settings.embedding_size),
            (input_size, settings.hidden_size),
            (1, settings.hidden_size),
            (settings.hidden_size, self._digits.shape[1] * _BASE),
        ]
        self._offsets = arrays.lengths_to_offsets(np.prod(self._shapes, axis=1))

    def first_weights(self) -> np.ndarray:
        """Return random initial weights that make the network equivalent to the unigram model."""
        weights = np.zeros(self._offsets[-1], np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(self._settings.seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        # Initialise hashed embeddings identically so that rarely updated ones add no noise.
        layers.embeddings[self._first_hashed :] = layers.embeddings[self._first_hashed]
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        return weights

    def tokens(self, texts: pa.Array) -> TokenBatch:
        """Tokenise the texts and build context windows, padded at text boundaries."""
        words = Words.of(texts, LOWER_CASE_TABLE)
        radius = self._settings.radius
        hashes = words.hashes()
        ids = lookup_indices(self._words, hashes) + 1
        positions = np.arange(len(ids)) + radius * (
            arrays.lengths_to_segment_ids(words.counts) + 1
        )
        padded = np.full(len(ids) + radius * (len(texts) + 1), _PADDING_ID, np.int32)
        hashed_ids = self._first_hashed + (
            hashes % self._settings.hashed_contexts
        ).astype(np.int32)
        padded[positions] = np.where(
            (ids != RARE_ID) & (ids < self._first_hashed), ids, hashed_ids
        )
        shifts = [shift for shift in range(-radius, radius + 1) if shift]
        contexts = np.column_stack([padded[positions + shift] for shift in shifts])
        return TokenBatch(hashes, ids, contexts, words.counts)

    def log_probabilities(self, weights: np.ndarray, tokens: TokenBatch) -> np.ndarray:
        """Return the log-probability of each token id given its context."""
        layers = self._layers(weights)
        probs = np.empty((len(tokens.ids), self._digits.shape[1]), np.float32)
        for start in range(0, len(probs), _TOKENS_PER_STEP):
            minibatch = slice(start, start + _TOKENS_PER_STEP)
            *_, scores, totals, target_indices = self._forward(
                layers, tokens.ids[minibatch], tokens.contexts[minibatch]
            )
            probs[minibatch] = (scores.ravel()[target_indices] / totals).reshape(
                -1, probs.shape[1]
            )
        np.maximum(probs, np.finfo(np.float32).tiny, out=probs)
        return (np.log(probs) @ np.ones(probs.shape[1], np.float32)).astype(np.float64)

    def trained(
        self, weights: np.ndarray, batches: Iterable[pa.Array]
    ) -> tuple[np.ndarray, int]:
        """Run one pass of minibatch gradient descent and return the new weights and token count."""
        weights, gradient = weights.copy(), np.zeros_like(weights)
        layers = self._layers(weights)
        grads = self._layers(gradient)
        dense_weights = weights[self._offsets[1] :]
        dense_gradient = gradient[self._offsets[1] :]
        first_moment = np.zeros_like(dense_weights)
        second_moment = np.zeros_like(dense_weights)
        rng = np.random.default_rng(self._settings.seed)
        steps = 0
        token_count = 0
        for tokens in map(self.tokens, batches):
            order = rng.permutation(len(tokens.ids))
            ids = tokens.ids[order]
            contexts = tokens.contexts.take(order, axis=0)
            for start in range(0, len(ids), _TOKENS_PER_STEP):
                minibatch = slice(start, start + _TOKENS_PER_STEP)
                self._backward(layers, grads, ids[minibatch], contexts[minibatch])
                steps += 1
                first_moment += (1 - _MOMENTUM) * (dense_gradient - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (
                    dense_gradient**2 - second_moment
                )
                bias_correction = (1 - _SQUARE_MOMENTUM**steps) ** 0.5 / (
                    1 - _MOMENTUM**steps
                )
                step_size = self._settings.learning_rate * bias_correction
                dense_weights -= (
                    step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
                )
            token_count += len(ids)
        return weights, token_count

    def _layers(self, weights: np.ndarray) -> Layers:
        parts = np.split(weights, self._offsets[1:-1])
        return Layers(*map(np.reshape, parts, self._shapes))

    def _forward(self, layers: Layers, ids: np.ndarray, contexts: np.ndarray) -> tuple:
        """Run the forward pass.

        Returns the inputs, the hidden activations and, for each digit, its 16 unnormalised
        probabilities, their sum and the flat index of the target.
        """
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(ids), -1)
        hidden = inputs @ layers.hidden
        hidden += layers.bias
        np.tanh(hidden, out=hidden)
        scores = (hidden @ layers.output).reshape(-1, _BASE)
        np.exp(np.clip(scores, -30, 30, out=scores), out=scores)
        scores *= self._shares.take(self._nodes.take(ids, axis=0).ravel(), axis=0)
        target_indices = (
            np.arange(0, scores.size, _BASE) + self._digits.take(ids, axis=0).ravel()
        )
        return (
            inputs,
            hidden,
            scores,
            scores @ np.ones(_BASE, np.float32),
            target_indices,
        )

    def _backward(
        self, layers: Layers, grads: Layers, ids: np.ndarray, contexts: np.ndarray
    ) -> None:
        """Write dense layer gradients to ``grads`` and apply SGD to the context embeddings."""
        inputs, hidden, logit_grads, totals, target_indices = self._forward(
            layers, ids, contexts
        )
        logit_grads /= totals[:, None]
        logit_grads.ravel()[target_indices] -= 1
        logit_grads = logit_grads.reshape(len(ids), -1)
        hidden_grads = logit_grads @ layers.output.T
        hidden_grads *= 1 - hidden * hidden
        np.matmul(hidden.T, logit_grads, out=grads.output)
        np.matmul(inputs.T, hidden_grads, out=grads.hidden)
        np.matmul(np.ones((1, len(ids)), np.float32), hidden_grads, out=grads.bias)

        updates = hidden_grads @ (
            layers.hidden.T * np.float32(-self._settings.embedding_rate)
        )
        dim = self._settings.embedding_size
        flat_indices = contexts.reshape(-1, 1).astype(np.int64) * dim + np.arange(dim)
        np.add.at(layers.embeddings.ravel(), flat_indices.ravel(), updates.ravel())


def _build_digit_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the hierarchical softmax tree.

    Returns the node and digit of each id at each level, and the relative frequencies of each
    node's 16 children.
    """
    depth = 1
    while _BASE**depth < len(counts):
        depth += 1
    leaf_counts = np.zeros(_BASE**depth)
    leaf_counts[: len(counts)] = counts
    ids = np.arange(len(counts))
    nodes = []
    digits = []
    priors = []
    for level in range(depth):
        leaves_per_child = _BASE ** (depth - level - 1)
        child_counts = leaf_counts.reshape(-1, _BASE, leaves_per_child).sum(axis=2)
        nodes.append(sum(map(len, priors)) + ids // (leaves_per_child * _BASE))
        digits.append(ids // leaves_per_child % _BASE)
        priors.append(
            child_counts / np.maximum(child_counts.sum(axis=1, keepdims=True), 1)
        )
    return (
        np.column_stack(nodes).astype(np.int32),
        np.column_stack(digits).astype(np.int8),
        np.concatenate(priors).astype(np.float32),
    )
