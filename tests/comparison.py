"""Helpers for comparing results against DuckDB reference queries over the same files."""

import re

import duckdb
import numpy as np
import pyarrow as pa

from wattline.sources.dataset import TABLE_SCHEMAS

# A register value within floating-point error of a rounding tie may round either way.
_ABSOLUTE_TOLERANCES = {"energy_rounded": 1.0001e-4}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in the dataset registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that schema and rows match the query, including row order if it ends in ORDER BY."""
    is_ordered = bool(re.search(r"^ORDER BY .*\Z", statement.strip(), re.MULTILINE))
    assert_same_table(result, run_sql(statement, data_dir), is_ordered)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, is_ordered: bool = False
) -> None:
    """Assert that two tables are equal, allowing for summation-order error in float columns."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not is_ordered:
        actual = _sorted(actual)
        expected = _sorted(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            tolerance = _ABSOLUTE_TOLERANCES.get(field.name, 1e-9)
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
