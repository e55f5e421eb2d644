"""Test churn labels on handwritten histories and updates to the labelled table."""

import pytest
from pyspark.sql import functions as F

from ebbwatch import execution
from ebbwatch.execution import create_small_dataframe
from ebbwatch.operators import labels
from ebbwatch.operators.cleaning import union_extracts
from ebbwatch.schema import KEYS, LABEL
from tests.builders import SNAPSHOT_ARROW_SCHEMA, write_rows

KEY_SCHEMA = "numero_de_cliente long, foto_mes int"

# Each row is (customer, month, row-based label, calendar-based label). The data ends in 202102.
HISTORIES = [
    (1, 202011, "Continua", "Continua"),
    (1, 202012, "Continua", "Continua"),
    (1, 202101, None, None),
    (1, 202102, None, None),
    (2, 202012, "BAJA+2", "BAJA+2"),
    (2, 202101, "BAJA+1", "BAJA+1"),
    (3, 202005, "Continua", "BAJA+2"),
    (3, 202006, "BAJA+2", "BAJA+1"),
    (3, 202102, None, None),
    (4, 201901, "BAJA+1", "BAJA+1"),
]


@pytest.fixture
def keys(spark):
    return create_small_dataframe(spark, (row[:2] for row in HISTORIES), KEY_SCHEMA)


def test_labels_count_later_months_ignoring_gaps_and_duplicates(keys):
    expected = [row[:3] for row in HISTORIES]
    duplicated_df = keys.union(keys)
    assert (
        sorted(labels.label_keys(duplicated_df, last_month=202102).collect())
        == expected
    )
    assert (
        sorted(labels.with_label(duplicated_df, last_month=202102).distinct().collect())
        == expected
    )


def test_calendar_labels_treat_missing_month_as_churn(keys):
    actual_df = labels.with_calendar_label(keys, labels.get_last_month(keys))
    assert sorted(actual_df.collect()) == [(*row[:2], row[3]) for row in HISTORIES]


@pytest.mark.parametrize("broadcast_limit", [execution.BROADCAST_VALUE_LIMIT, 0])
def test_selected_months_are_labelled_using_full_history(
    keys, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "BROADCAST_VALUE_LIMIT", broadcast_limit)
    actual_df = labels.get_labelled_snapshots(
        keys.union(keys), [202005, 202012], F.col(LABEL) == "Continua"
    )
    assert sorted(actual_df.collect()) == [
        (1, 202012, "Continua"),
        (3, 202005, "Continua"),
    ]


def test_union_extracts_rejects_mismatched_columns(keys):
    with pytest.raises(ValueError, match="extra"):
        union_extracts(keys, keys.withColumn("extra", F.lit(1)))


@pytest.fixture
def extracts(tmp_path):
    def write_extract(name, rows):
        records = [dict(zip((*KEYS, "mpayroll"), row, strict=True)) for row in rows]
        write_rows(tmp_path / f"{name}.parquet", records, SNAPSHOT_ARROW_SCHEMA)

    write_extract(
        "customer_months", [(1, 202001, 5.0), (2, 202001, 5.0), (3, 202001, None)] * 2
    )
    write_extract(
        "customer_months_update",
        [(1, 202005, 6.0), (2, 202001, None), (3, 202001, None)] * 2,
    )
    return str(tmp_path)
