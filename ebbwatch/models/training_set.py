"""Build training sets from labelled snapshots."""

import json
import math
import threading
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Self

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import MAX_CONCURRENT_JOBS, checkpoint
from ebbwatch.functions.numbers import numbers_sql
from ebbwatch.functions.sql import array_of, literal
from ebbwatch.operators.columns import WITHOUT_PERSONAL_LOANS, DropRule
from ebbwatch.operators.labels import is_churner, with_targets
from ebbwatch.schema import KEYS, LABEL, LABEL_COLUMNS, WEIGHT
from ebbwatch.session import parallelism

VECTOR = "features"
TARGET = "label"

# Spark ML trees do not accept nulls. A sentinel below all real values lets a split isolate them.
MISSING_SENTINEL = -1e30

_INTERNAL_FIELD_OPTIONS = {"init": False, "repr": False, "compare": False}

# Boosting runs hundreds of short stages, so each task needs enough work to justify its overhead.
_MIN_CELLS_PER_TASK = 500_000
_MAX_CELLS_PER_TASK = 48_000_000
# Each task emits one histogram per node and feature regardless of its row count. Beyond the base
# count, add a task only if there is a free core and enough rows for it.
_BASE_TASK_COUNT = 8
_MIN_ROWS_PER_TASK = 10_000
# Concurrent fits share the available cores, but each is allowed at least this many tasks.
_BASE_SHARED_TASK_COUNT = 3


def get_feature_columns(
    df: DataFrame, drop_rule: DropRule = WITHOUT_PERSONAL_LOANS
) -> list[str]:
    """Return all column names except keys, labels and those excluded by ``drop_rule``."""
    return [
        name
        for name in drop_rule.kept(df.columns)
        if name not in (*KEYS, *LABEL_COLUMNS)
    ]


def build_feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, filling nulls with ``MISSING_SENTINEL``."""
    filled_exprs = (
        f"coalesce({expr}, {literal(MISSING_SENTINEL)})"
        for expr in numbers_sql(df, features)
    )
    return array_of(filled_exprs)


def with_feature_vectors(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return checkpointed keys, labels and ``features`` arrays for repeated scoring."""
    vector = build_feature_vector(labelled_df, features).alias(VECTOR)
    return checkpoint(labelled_df.select(*KEYS, LABEL, vector))


def select_features_by_index(indices: Sequence[int]) -> Column:
    """Select elements of the ``features`` array by index, keeping the query plan size constant.

    The array must be materialized. If built in the same plan, it is recomputed for each element.
    """
    index_array = F.from_json(F.lit(json.dumps(indices)), "array<int>")
    return F.transform(index_array, lambda index: F.col(VECTOR)[index])


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed keys, ``features`` array, binary ``label`` and weight, reusable across fits.

    Rows are partitioned and sorted by key, so a fit does not depend on input order.
    ``stayer_share`` is the fraction of non-churners retained by undersampling.
    ``bin_edges`` and ``bin_blocks`` cache the feature thresholds and binned rows by bin count,
    so that fits can share them. The ``binning`` lock is held while they are computed.
    """

    rows: DataFrame
    features: Sequence[str]
    size: int
    positives: int
    stayer_share: float = 1.0
    bin_edges: dict[int, list] = field(default_factory=dict, **_INTERNAL_FIELD_OPTIONS)
    bin_blocks: dict[int, RDD] = field(default_factory=dict, **_INTERNAL_FIELD_OPTIONS)
    binning: AbstractContextManager = field(
        default_factory=threading.Lock, **_INTERNAL_FIELD_OPTIONS
    )

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str] | None = None,
        include_next_month: bool = True,
        non_churner_fraction: float = 1.0,
        concurrent_fits: int = 1,
    ) -> Self:
        """Build a training set from all rows with a non-null label.

        ``BAJA+2`` is positive, as is ``BAJA+1`` if ``include_next_month`` is set. Labels are
        counted first, so the input should be materialized or cheap to count. A higher
        ``concurrent_fits`` gives each fit fewer, larger partitions.
        """
        features = list(
            get_feature_columns(labelled_df) if features is None else features
        )
        vectors_df = labelled_df.select(
            *KEYS, LABEL, build_feature_vector(labelled_df, features).alias(VECTOR)
        )
        train_df = with_targets(vectors_df.filter(F.col(LABEL).isNotNull())).select(
            *KEYS,
            VECTOR,
            is_churner(include_next_month).cast("double").alias(TARGET),
            WEIGHT,
        )
        num_rows, num_positives = train_df.select(
            F.count("*"), F.count_if(F.col(TARGET) == 1)
        ).first()
        num_partitions = _compute_partition_count(
            train_df.sparkSession, num_rows, num_rows * len(features), concurrent_fits
        )
        train_df = checkpoint(
            train_df.repartition(num_partitions, *KEYS).sortWithinPartitions(*KEYS)
        )
        return cls(train_df, features, num_rows, num_positives, non_churner_fraction)

    @property
    def has_both_classes(self) -> bool:
        """Whether the data contains both positive and negative rows."""
        return 0 < self.positives < self.size

    @property
    def positive_rate(self) -> float:
        """The fraction of positive rows, or 0 if the training set is empty."""
        return self.positives / max(self.size, 1)

    @property
    def thinning_log_odds(self) -> float:
        """The offset to add to fitted log-odds to correct for undersampling."""
        return math.log(self.stayer_share) if self.stayer_share > 0 else 0.0


def _compute_partition_count(
    spark: SparkSession, rows: int, cells: int, concurrent_fits: int
) -> int:
    cores = spark.sparkContext.defaultParallelism
    task_limit = max(min(rows // _MIN_ROWS_PER_TASK, cores), _BASE_TASK_COUNT)
    if concurrent_fits > 1:
        cores_per_fit = math.ceil(cores / min(concurrent_fits, MAX_CONCURRENT_JOBS))
        task_limit = min(task_limit, max(cores_per_fit, _BASE_SHARED_TASK_COUNT))
    target_tasks = min(
        math.ceil(cells / _MIN_CELLS_PER_TASK), parallelism(spark), task_limit
    )
    return max(target_tasks, math.ceil(cells / _MAX_CELLS_PER_TASK), 2)
