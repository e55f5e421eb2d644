"""Tests that samples and splits have the expected sizes and are independent of row order."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ebbwatch import campaign
from ebbwatch.operators.sampling import noise_column_names
from ebbwatch.plans import samples
from ebbwatch.schema import LABEL_COLUMNS
from tests.builders import SNAPSHOT_ARROW_SCHEMA, write_rows


def collect_labels(rows):
    labels = {(row.numero_de_cliente, row.foto_mes): row.clase_ternaria for row in rows}
    assert len(labels) == len(rows)
    return labels


def get_retained_customers(labels):
    return {customer for (customer, _), label in labels.items() if label == "Continua"}


def undersample_labels(labels, sampled_ids):
    return {
        key: label
        for key, label in labels.items()
        if label != "Continua" or key[0] in sampled_ids
    }


def test_builds_train_test_and_predict_sets(spark, bank, store):
    rows = samples.training_sets_build(spark, bank.path, store.root).collect()
    splits = {
        name: collect_labels([r for r in rows if r.conjunto == name])
        for name in ("train", "test")
    }
    all_labels = bank.labels(campaign.TRAIN_MONTHS)
    sampled_ids = get_retained_customers(splits["train"])

    assert len(sampled_ids) == (len(get_retained_customers(all_labels)) + 5) // 10
    assert splits["train"] == undersample_labels(all_labels, sampled_ids)
    assert splits["test"] == bank.labels(campaign.TEST_MONTHS)
    predict_labels = collect_labels([row for row in rows if row.conjunto == "predict"])
    assert predict_labels == dict.fromkeys(bank.labels([campaign.PREDICTION_MONTH]))
    assert {row.cmobile_app_trx for row in rows} == {0.0, 1.5, 3.0}

    noise = np.array([[row[name] for row in rows] for name in noise_column_names()])
    assert noise.min() >= 0 and noise.max() < 1
    assert np.abs(np.sort(noise) - np.linspace(0, 1, len(rows))).max() < 0.06
    assert np.abs(np.corrcoef(noise) - np.eye(5)).max() < 0.1

    features = store.read("set_features").columns
    assert features[:5] == noise_column_names() and len(features) == 5 + 152 + 1
    assert not {*LABEL_COLUMNS, "mprestamos_personales"} & set(features)
    sizes = {row.conjunto: row.filas for row in store.read("set_sizes").collect()}
    assert sizes == Counter(row.conjunto for row in rows)


def test_undersampling_keeps_all_rows_of_selected_customers(spark, bank, store):
    rows = samples.customer_undersample(spark, bank.path, store.root).collect()
    all_labels = bank.labels(campaign.TUNING_MONTHS)
    sampled_ids = {row.numero_de_cliente for row in rows if row.sorteado}
    expected_ids = {
        customer for customer, _ in undersample_labels(all_labels, sampled_ids)
    }

    assert (
        sampled_ids <= get_retained_customers(all_labels)
        and len(sampled_ids) == len(get_retained_customers(all_labels)) // 10
    )
    assert collect_labels(rows) == {
        key: label for key, label in all_labels.items() if key[0] in expected_ids
    }
    assert all(row.sorteado == (row.numero_de_cliente in sampled_ids) for row in rows)
    assert rows != sorted(rows) and len(store.read("undersample").columns) == 156


def test_bernoulli_subsample_undersamples_retained_customers(spark, bank):
    actual = collect_labels(samples.bernoulli_subsample(spark, bank.path).collect())
    all_labels = bank.labels(campaign.TRAIN_MONTHS)
    num_retained = len(get_retained_customers(all_labels))
    assert actual == undersample_labels(all_labels, get_retained_customers(actual))
    assert (
        abs(len(get_retained_customers(actual)) - num_retained / 10)
        <= 1.5 * math.sqrt(num_retained) + 1
    )


def test_splits_are_stratified_unbiased_and_distinct(spark, bank):
    rows = samples.public_private_split(spark, bank.path).collect()
    class_counts = Counter(bank.labels([campaign.LAST_TEST_MONTH]).values())
    public_rows = [row for row in rows if row.tipo == "public"]
    sizes = Counter((row.split_id, row.clase_ternaria) for row in public_rows)

    assert len({row[:2] for row in rows}) == len(rows) == 50 * class_counts.total()
    assert all(
        abs(sizes[n, name] - 0.3 * class_counts[name]) < 1
        for n in range(50)
        for name in class_counts
    )
    public_counts = Counter(row.numero_de_cliente for row in public_rows)
    assert (
        len(public_counts) == class_counts.total() and max(public_counts.values()) < 30
    )


@pytest.mark.parametrize(
    "job",
    [
        samples.training_sets_build,
        samples.bernoulli_subsample,
        samples.public_private_split,
    ],
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, bank, tmp_path, job
):
    rows = random.Random(0).sample(bank.rows, len(bank.rows))
    for part in range(3):
        write_rows(
            tmp_path / f"customer_months.parquet/{part}.parquet",
            rows[part::3],
            SNAPSHOT_ARROW_SCHEMA,
        )
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, bank.path).collect()
    )
