"""Helpers for comparing a DataFrame with a SQL result or another DataFrame, ignoring row order."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freshet.plans.inputs import TABLES


def get_data_folder(name: str) -> str:
    """Return the path of the named dataset folder under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a folder's tables and return the result."""
    with duckdb.connect() as connection:
        # Parquet min/max statistics exclude NaN, so DuckDB may wrongly infer a column has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name, _ in TABLES.values():
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        lengths = [
            pc.list_value_length(array).to_pylist() for array in (actual, expected)
        ]
        assert lengths[0] == lengths[1], f"list lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    values = [
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        # Subtracting large flows causes cancellation error, so scale atol by the column's magnitude.
        max_magnitude = np.abs(values[1][np.isfinite(values[1])]).max(initial=0)
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-14 * max_magnitude, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, err_msg=name)
