"""Compare results, ignoring row order and floating-point rounding error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for column in actual.column_names:
        _assert_same_values(
            actual[column].combine_chunks(), expected[column].combine_chunks(), column
        )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_values(actual: pa.Array, expected: pa.Array, column: str) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual), pc.list_value_length(expected), column
        )
        _assert_same_values(actual.flatten(), expected.flatten(), column)
        return
    assert (
        actual.type == expected.type
    ), f"{column} is {actual.type} instead of {expected.type}"
    if pa.types.is_floating(actual.type):
        assert actual.is_null().equals(
            expected.is_null()
        ), f"{column} is null in other rows"
        non_null_arrays = (array.drop_null().to_numpy() for array in (actual, expected))
        np.testing.assert_allclose(
            *non_null_arrays, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=column
        )
    else:
        assert actual.equals(expected), f"{column}: {actual.diff(expected)[:600]}"
