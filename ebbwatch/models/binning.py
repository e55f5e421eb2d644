"""Feature binning, computed once per training set and cached across fits."""

import math
import operator
import pickle
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.models import bin_batches
from ebbwatch.models.training_set import TARGET, VECTOR, TrainingSet
from ebbwatch.schema import KEYS, WEIGHT


def compute_base_margin(training: TrainingSet) -> float:
    """Return the log-odds of the positive class."""
    return math.log(training.positive_rate / (1 - training.positive_rate))


def bin_training_set(training: TrainingSet, bins: int) -> tuple[list[np.ndarray], RDD]:
    """Return the bin edges and persisted binned blocks. Concurrent fits wait for the first call."""
    with training.binning:
        if bins not in training.bin_blocks:
            training.bin_edges[bins] = _bin_edges(training, bins)
            training.bin_blocks[bins] = _build_binned_blocks(
                training, training.bin_edges[bins]
            )
    return training.bin_edges[bins], training.bin_blocks[bins]


def _bin_edges(training: TrainingSet, bins: int) -> list[np.ndarray]:
    """Compute sorted edges per feature: one bin per distinct value if possible, else quantiles.

    Edges are based on exact value counts over all rows. A value frequent enough to fill two or more
    bins gets an edge on both sides, and the other values share the remaining bins.
    """
    edges_by_feature = dict(
        training.rows.select(F.col(VECTOR).alias("values"))
        .mapInArrow(bin_batches.value_counts, bin_batches.COUNTS_SCHEMA)
        .groupBy("feature")
        .applyInArrow(
            bin_batches.make_bin_edges_function(bins), bin_batches.EDGES_SCHEMA
        )
        .collect()
    )
    return [
        np.array(edges_by_feature[feature]) for feature in range(len(training.features))
    ]


def _build_binned_blocks(training: TrainingSet, edges: list[np.ndarray]) -> RDD:
    df = training.rows.select(
        VECTOR, TARGET, WEIGHT, F.xxhash64(*KEYS), F.spark_partition_id()
    )
    to_blocks = partial(
        bin_batches.binned_blocks, edges=edges, margin=compute_base_margin(training)
    )
    df = df.toDF("values", "label", "weight", "key", "part")
    pickled_df = checkpoint(df.mapInArrow(to_blocks, "block binary"))
    # Use an RDD because a fit runs hundreds of short jobs, where query planning would dominate.
    blocks = pickled_df.rdd.map(operator.itemgetter(0)).map(pickle.loads)
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)
