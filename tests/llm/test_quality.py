"""Tests for the quality classifier, evaluated on held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.llm.jobs import quality_scores
from ebbwatch.llm.kernels.text_statistics import STATISTICS, text_statistics
from ebbwatch.llm.quality import FourierFeatures, fit_quality_model
from tests.llm import corpus
from tests.llm.corpus import documents

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    stats, blank, null = text_statistics(
        pa.array(["The the 7 ab!\nab!", " ", None])
    ).to_pylist()
    ratios = {
        name: value**2 for name, value in zip(STATISTICS[2:], stats[2:], strict=True)
    }
    assert blank is None and null is None
    assert stats[:2] == pytest.approx([math.log(5), math.log(1 + 13 / 5)])
    assert ratios == pytest.approx(
        {
            "lower_case": 9 / 14,
            "upper_case": 1 / 14,
            "digits": 1 / 14,
            "line_breaks": 1 / 14,
            "punctuation": 0,
            "symbols": 2 / 14,
            "stop_words": 2 / 5,
            "one_letter_words": 1 / 5,
            "stutters": 2 / 5,
            "top_word": 1 / 5,
            "repeated_words": 2 / 5,
            "repeated_trigrams": 0,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    features = FourierFeatures.draw(np.array([1.0, 2.0]), 20_000, seed=1)
    left, right = features.of(pa.array([[0.0, 1.0], [1.0, 3.0]]))[:, :-1]
    assert left @ right == pytest.approx(math.exp(-1), abs=0.03)


def test_model_learns_nonlinear_rule_and_is_calibrated(spark):
    # Medium-length texts are labelled positive 80% of the time; all others are negative.
    rng = random.Random(3)
    lengths = rng.choices([4, 30, 200], k=2400)
    docs = documents(
        spark, enumerate(corpus.generate_text(rng, length) for length in lengths)
    )
    labels = [(i, int(lengths[i] == 30 and rng.random() < 0.8)) for i in range(2000)]
    model = fit_quality_model(
        docs,
        create_small_dataframe(spark, [*labels, (None, 1), (3, None)], LABEL_SCHEMA),
    )
    held_out = model.score(docs.filter("doc_id >= 2000")).collect()
    for length, positive_rate in {4: 0, 30: 0.8, 200: 0}.items():
        scores = [row.score for row in held_out if lengths[row.doc_id] == length]
        assert np.mean(scores) == pytest.approx(positive_rate, abs=0.06)
    assert all(row.predicted == (row.score >= 0.7) for row in held_out)
    assert (np.diff(model.probabilities) >= 0).all()

    texts = [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(rng, 200_000)] * 2
    edge_case_docs = documents(spark, ((None, text) for text in texts))
    edge_case_docs = corpus.with_clashing_columns(edge_case_docs).withColumn(
        "score", F.lit("old")
    )
    rows = model.score(edge_case_docs).collect()
    assert len(rows) == len(texts) and corpus.preserves_colliding_columns(rows)
    assert len({(row.text, row.score) for row in rows}) == len(texts) / 2
    assert all(0 <= row.score <= bool(corpus.split_words(row.text)) for row in rows)


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(1, 0), (1, 0)], 0), ([(1, 0), (1, 1)], 0.5)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, "others")])
    model = fit_quality_model(docs, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [score, score]
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    labels = spark.read.parquet(str(sf_dir / "labels.parquet"))
    rows = (
        quality_scores(spark, str(sf_dir))
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
