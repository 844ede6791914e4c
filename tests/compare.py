"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from polargrid.sources.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match. Floats may differ by ``tolerance``, but null and NaN are distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_format_type(field.type) for field in actual.schema] == [
        _format_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        _assert_same_values(actual_col, expected_col, name, tolerance)


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual),
            pc.list_value_length(expected),
            f"length of {name}",
            0,
        )
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), name, tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
