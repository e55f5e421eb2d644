"""Tests for the number of tasks used by each model training step."""

from ebbwatch.models import training_set
from ebbwatch.models.training_set import TrainingSet


def test_training_task_count_is_bounded_with_many_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(training_set, "parallelism", lambda _: 200)
    monkeypatch.setattr(training_set, "_MIN_CELLS_PER_TASK", 1)
    columns = (
        "id as numero_de_cliente",
        "202101 as foto_mes",
        "'Continua' as clase_ternaria",
        "id",
    )
    training_data = TrainingSet.of(spark.range(1000).selectExpr(*columns))
    assert (training_data.rows.rdd.getNumPartitions(), training_data.rows.count()) == (
        8,
        1000,
    )
