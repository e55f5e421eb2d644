"""Score documents by pseudo-likelihood with a masked language model trained on the same corpus.

Each token is masked in turn and predicted from its left and right context. The sum of these
log-probabilities is the document's pseudo-log-likelihood. Tokens are words, with A-Z lowercased.

The network predicts the most frequent words individually and all others as one rare-word class.
Within that class, a word's probability is its relative frequency, computed from exact corpus counts
kept in a distributed table. The vocabulary is therefore unbounded, while the weights have a fixed
size and can be sent to every task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.llm.frames import DOC_ID, TEXT
from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.window_network import RARE_ID, NetworkSettings, WindowNetwork
from ebbwatch.llm.kernels.words import LOWER_CASE_TABLE, Words, slices
from ebbwatch.session import parallelism

DEFAULT_NETWORK_SETTINGS = NetworkSettings()

_WEIGHTS_PER_ROW = 1024


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network with checkpointed word counts and the total count of rare words."""

    network: WindowNetwork
    weights: np.ndarray
    word_counts: DataFrame
    rare_total: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` per row.

        Every token is scored, and words unseen in training get a count of 1. A text that is null or
        has no words gets a log-likelihood of 0 and a null perplexity. Rows are scored
        independently, even if ``doc_id`` is null or duplicated. Other columns are not read.
        """
        indexed_df = self._network_scores(docs).withColumn(
            "row", F.monotonically_increasing_id()
        )
        scores_df = checkpoint(indexed_df)
        rare_word_prob = F.coalesce("count", F.lit(1)) / self.rare_total
        rare_scores_df = (
            scores_df.select("row", F.explode("rare_words").alias("word"))
            .join(self.word_counts.hint("shuffle_hash"), "word", "left")
            .groupBy("row")
            .agg(F.sum(F.log(rare_word_prob)).alias("within_class"))
        )
        log_likelihood = F.col("of_ids") + F.coalesce("within_class", F.lit(0.0))
        return scores_df.join(rare_scores_df.hint("merge"), "row", "left").select(
            DOC_ID,
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
        )

    def _network_scores(self, docs: DataFrame) -> DataFrame:
        network, weights = self.network, self.weights

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch[DOC_ID]
                for texts in slices(batch[TEXT]):
                    tokens = network.tokens(texts)
                    text_ids = arrays.lengths_to_segment_ids(tokens.counts)
                    is_rare = tokens.ids == RARE_ID
                    log_prob_sums = np.bincount(
                        text_ids, network.log_probabilities(weights, tokens), len(texts)
                    )
                    offsets = np.searchsorted(
                        text_ids[is_rare], np.arange(len(texts) + 1)
                    )
                    rare_words = tokens.hashes[is_rare].view(np.int64)
                    yield pa.record_batch(
                        {
                            DOC_ID: doc_ids[: len(texts)],
                            "n_tokens": tokens.counts,
                            "of_ids": log_prob_sums.astype(np.float64),
                            "rare_words": pa.ListArray.from_arrays(offsets, rare_words),
                        }
                    )
                    doc_ids = doc_ids[len(texts) :]

        texts_df = docs.select(
            F.col(DOC_ID).cast("long").alias(DOC_ID), F.col(TEXT).alias(TEXT)
        )
        schema = f"{DOC_ID} long, n_tokens long, of_ids double, rare_words array<long>"
        return texts_df.mapInArrow(score_partition, schema)


def train_masked_model(
    docs: DataFrame,
    settings: NetworkSettings = DEFAULT_NETWORK_SETTINGS,
    epochs: int = 1,
    syncs: int = 3,
) -> MaskedLanguageModel:
    """Build the vocabulary and train on all tokens of every ``text``, including duplicate rows.

    Each epoch splits the corpus into ``syncs`` shards. For each shard, every task trains a replica
    of the network on its partition, and Spark averages the replicas weighted by token count. If the
    corpus has no words, the model assigns probability 1 to every token.
    """
    texts_df = docs.select(F.col(TEXT).alias(TEXT))
    counts_df = checkpoint(_count_words(texts_df))
    vocab = (
        counts_df.orderBy(F.desc("count"), "word")
        .limit(settings.output_words)
        .toArrow()
    )
    vocab = vocab.sort_by([("count", "descending"), ("word", "ascending")])
    counts = vocab["count"].to_numpy()
    # Add one to reserve probability mass for unseen words.
    rare_total = (
        (counts_df.select(F.sum("count")).first()[0] or 0) - int(counts.sum()) + 1
    )
    vocab_hashes = vocab["word"].to_numpy().view(np.uint64)
    network = WindowNetwork(settings, vocab_hashes, np.append(rare_total, counts))

    weights = network.first_weights()
    for epoch in range(epochs):
        shard = F.pmod(F.xxhash64(TEXT, F.lit(epoch)), F.lit(syncs))
        for shard_id in range(syncs):
            weights = _train_and_average(
                texts_df.filter(shard == shard_id), network, weights
            )
    return MaskedLanguageModel(network, weights, counts_df, rare_total)


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes = [
                Words.of(texts, LOWER_CASE_TABLE).hashes()
                for texts in slices(batch[TEXT])
            ]
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    partial_counts_df = texts_df.mapInArrow(count_batch_words, "word long, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _train_and_average(
    texts_df: DataFrame, network: WindowNetwork, weights: np.ndarray
) -> np.ndarray:
    offsets = np.append(np.arange(0, len(weights), _WEIGHTS_PER_ROW), len(weights))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_slices = (texts for batch in batches for texts in slices(batch[TEXT]))
        local_weights, token_count = network.trained(weights, text_slices)
        if token_count:
            yield pa.record_batch(
                {
                    "start": offsets[:-1],
                    "tokens": np.full(len(offsets) - 1, token_count),
                    "weights": arrays.to_binary_column(local_weights, offsets),
                }
            )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, total_tokens = 0.0, 0
        for batch in batches:
            replicas = arrays.column_bytes(batch["weights"])[0].view(np.float32)
            counts = batch["tokens"].to_numpy()
            weighted_sum = weighted_sum + counts @ replicas.reshape(len(batch), -1)
            total_tokens = total_tokens + counts.sum()
        mean = (weighted_sum / total_tokens).astype(np.float32)
        yield pa.record_batch(
            {"start": batch["start"][:1], "weights": [mean.tobytes()]}
        )

    averaged_rows = (
        texts_df.coalesce(parallelism(texts_df.sparkSession))
        .mapInArrow(train_partition, "start long, tokens long, weights binary")
        .groupBy("start")
        .applyInArrow(average_weights, "start long, weights binary")
        .collect()
    )
    if not averaged_rows:
        return weights
    return np.frombuffer(
        b"".join(row.weights for row in sorted(averaged_rows)), np.float32
    )
