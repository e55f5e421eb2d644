"""Streaming ensemble scores, updated as each member model's score files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.campaign import FINALIST_EXPERIMENTS
from ebbwatch.functions.numbers import sum_columns, flag
from ebbwatch.schema import CUSTOMER, EXPERIMENT, KEYS, MONTH, SCORE
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import TEST_SCORES
from ebbwatch.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    upsert_batch,
    read_table_stream,
)

_SCORE_SCHEMA = f"{EXPERIMENT} string, {MONTH} int, {CUSTOMER} bigint, {SCORE} double"


def stream_score_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    models: Sequence[str] = FINALIST_EXPERIMENTS,
) -> DataFrame:
    """Track how many models have scored each customer-month and, once all have, the mean score."""
    store = OutputStore.open(spark, output_dir, "ensemble_scores")
    ensemble = KeyedTable(store, "ensemble_scores", KEYS, partitioned_by=MONTH)
    member_scores = {
        f"score_{index}": F.when(F.col(EXPERIMENT) == model, F.col(SCORE))
        for index, model in enumerate(sorted(models))
    }

    def merge_scores(df: DataFrame) -> DataFrame:
        scores = [F.max(name) for name in member_scores]
        return df.groupBy(*KEYS).agg(
            sum_columns(flag(score.isNotNull()) for score in scores).alias("n_modelos"),
            (sum_columns(scores) / len(scores)).alias(SCORE),
            *(
                score.alias(name)
                for name, score in zip(member_scores, scores, strict=True)
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(ensemble, batch_id, batch_df, merge_scores)

    score_stream = (
        read_table_stream(spark, data_dir, TEST_SCORES, _SCORE_SCHEMA, trigger)
        .filter(F.col(EXPERIMENT).isin(*models) & F.col(SCORE).isNotNull())
        .withColumns(member_scores)
    )
    run_foreach_batch(
        score_stream.select(*KEYS, *member_scores), ensemble, process_batch, trigger
    )
    return ensemble.read().drop(*member_scores)
