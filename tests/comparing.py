"""Compare Spark results with expected rows, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = {"rtol": 1e-9, "atol": 1e-12}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows. Floats use a tolerance and must not be NaN."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            non_null = (
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
            )
            np.testing.assert_allclose(
                *non_null, equal_nan=False, err_msg=name, **TOLERANCE
            )
        else:
            pairs = enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            )
            first_mismatch = [index for index, (left, right) in pairs if left != right][
                :1
            ]
            assert not first_mismatch, [
                table.take(first_mismatch).to_pylist() for table in (actual, expected)
            ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
