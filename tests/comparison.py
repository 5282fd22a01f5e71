"""Helpers for running the jobs' SQL in DuckDB and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tolerances are effectively relative for magnitudes above 1 and absolute below.
DOUBLE_TOLERANCE = 1e-8
FLOAT_TOLERANCE = 1e-6


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_struct(actual.type):
        for field, left, right in zip(
            actual.type, actual.flatten(), expected.flatten(), strict=True
        ):
            _assert_same_values(f"{name}.{field.name}", left, right, tolerance)
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} is not {expected.type}"
        left, right = (
            values.drop_null().to_numpy(zero_copy_only=False)
            for values in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            effective_tolerance = (
                max(tolerance, FLOAT_TOLERANCE)
                if actual.type == pa.float32()
                else tolerance
            )
            np.testing.assert_allclose(
                left,
                right,
                rtol=effective_tolerance,
                atol=effective_tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = DOUBLE_TOLERANCE
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )
