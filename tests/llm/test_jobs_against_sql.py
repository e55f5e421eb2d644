"""Compare corpus jobs that have a SQL equivalent against their reference SQL on sample data."""

import pytest

from ebbwatch.jobs import get_reference_sql
from ebbwatch.llm import jobs
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicate_components, jobs.repeated_passages, jobs.nearest_vectors],
)
def test_job_matches_reference_sql(spark, sample_data, job):
    data_dir = sample_data / "sf0.01"
    expected = connect_duckdb(data_dir).sql(get_reference_sql(job)).to_arrow_table()
    assert_same_rows(job(spark, str(data_dir)).toArrow(), expected)
