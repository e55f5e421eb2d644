"""Test that every job with reference SQL matches DuckDB's result for that SQL."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbwatch.jobs import discover_jobs, get_reference_sql
from ebbwatch.operators.banking_packs import ALL_PACKS
from ebbwatch.plans.packs import domain_packs_run
from ebbwatch.schema import KEYS
from tests.comparison import assert_same_rows, connect_duckdb

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def rough_data(sample_data: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample tables, adding nulls, duplicates and all-null columns in one month."""
    data_dir = tmp_path_factory.mktemp("rough")
    for path in (sample_data / "sf0.01").glob("*.parquet"):
        shutil.copyfile(path, data_dir / path.name)
    table = pq.read_table(data_dir / "customer_months.parquet")
    rng = random.Random(3)
    rows = list(
        {tuple(row[key] for key in KEYS): row for row in table.to_pylist()}.values()
    )
    for row in rows:
        row.update(dict.fromkeys(rng.sample(table.column_names[len(KEYS) :], 4)))
        if row["foto_mes"] == 202003:
            row.update(
                mcuentas_saldo=None, tmobile_app=None, mpayroll=rng.choice([0.0, -0.0])
            )
    rows += rng.sample(rows, 300) + [rows[100]] * 2000
    rng.shuffle(rows)
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), data_dir / "customer_months.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, rough_data, name):
    expected = (
        connect_duckdb(rough_data).sql(get_reference_sql(JOBS[name])).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, rough_data).toArrow(), expected)


def test_combined_packs_match_per_pack_reference_sql(spark, rough_data):
    connection = connect_duckdb(rough_data)
    expected = []
    for pack in ALL_PACKS:
        features = (
            connection.sql(get_reference_sql(JOBS[pack.name]))
            .df()
            .drop(columns=list(KEYS))
        )
        for name, values in features.astype(float).items():
            checksum = {"filled": values.count(), "abs_sum": values.abs().sum()}
            expected.append({"feature": name, "pack": pack.name, **checksum})
    assert_same_rows(
        domain_packs_run(spark, rough_data).toArrow(), pa.Table.from_pylist(expected)
    )
