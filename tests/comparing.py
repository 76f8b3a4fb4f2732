"""Helpers for comparing a job's output with its reference SQL query run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from metrogauge.catalog import sql_for
from metrogauge.sources.tables import TABLES


def query(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_sortable_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_list(column.type):
        return pc.binary_join(column.cast(pa.list_(pa.string())), "|")
    return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column


def _sort_table(table: pa.Table) -> pa.Table:
    sortable = pa.table(
        [_to_sortable_column(column) for column in table.columns], table.column_names
    )
    sort_fields = sorted(
        sortable.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sortable.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-11
            )
        else:
            equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        both_null = pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
        mismatches = np.flatnonzero(~(equal | both_null))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as {actual.take(mismatches[:2]).to_pylist()}"
            f" instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_matches_sql(
    result_df: DataFrame, query_name: str, input_dir: str | Path
) -> None:
    """Assert that ``result_df`` matches the named SQL query run on the same input tables."""
    assert_same_rows(result_df.toArrow(), query(input_dir, sql_for(query_name)))
