"""Helpers for comparing results with each other and with reference SQL run in DuckDB."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse import registry
from tillhouse.schemas import SOURCE_TABLES

# Ratios and fitted values need a tolerance, as floating-point sums depend on order. Monetary values must match exactly.
INEXACT_COLUMNS = {
    "cumulative_share",
    "drift",
    "elasticity",
    "intercept",
    "lift",
    "mean_gap",
    "mean_lag",
    "median_price",
    "mix_index",
    "month_growth",
    "province_share",
    "q1_price",
    "q3_price",
    "r_squared",
    "revenue_share",
    "price_ceiling",
    "price_floor",
    "price_index",
    "score",
    "weighted_price",
    "year_growth",
}


def run_statement(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the sorted rows of a SQL statement that may reference the shared table definitions."""
    return collect_sorted_rows(
        run_statement(data_dir, registry.with_shared_tables(statement))
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if name in INEXACT_COLUMNS:
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        elif actual[name] != expected[name]:
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    order_by = ", ".join(
        f'"{name}"'
        for name in sorted(table.column_names, key=lambda name: name in INEXACT_COLUMNS)
    )
    with duckdb.connect() as connection:
        return connection.from_arrow(table).order(order_by).to_arrow_table()
