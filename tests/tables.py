"""Helpers for writing small input tables and reading job output."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from metrogauge.sources.tables import TABLES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the input table ``name``."""
    columns = (column.split() for column in TABLES[name].schema.split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple] | pa.Table) -> str:
    """Write each input table as three Parquet files so that multiple tasks read it."""
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows)
        (folder / f"{name}.parquet").mkdir(parents=True)
        size = table.num_rows // 3 + 1
        for part in range(3):
            pq.write_table(
                table[part * size :][:size], folder / f"{name}.parquet/{part}.parquet"
            )
    return str(folder)


def read_input(folder: str, name: str) -> pa.Table:
    return pq.read_table(Path(folder, f"{name}.parquet"))


def read_report(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and data rows of a CSV report, reading part files in name order."""
    headers, rows = set(), []
    for part in sorted(folder.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as file:
            header, *body = csv.reader(file)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), rows


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def create_df(spark, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows without requiring Python workers."""
    if not rows:
        return spark.read.schema(schema).parquet()
    columns = [pa.array(column) for column in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, StructType.fromDDL(schema).names), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of every action in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max((e.executionId() for e in list_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_id
    ]
