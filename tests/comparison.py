"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-6
) -> None:
    """Assert that columns, types and rows match in any order, comparing floats with a tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name}: {actual_col.type} against {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=tolerance,
                equal_nan=True,
                err_msg=name,
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} values differ, such as {mismatches[0]}"


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
