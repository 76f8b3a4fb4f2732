"""DataFrame size metrics. Materialized DataFrames are measured on write, with no extra pass."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from metrogauge.functions import quoted


class FrameSize(NamedTuple):
    """A DataFrame's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int


_FIXED_WIDTH = "8L"
_SIZE_CACHE: WeakKeyDictionary[DataFrame, FrameSize] = WeakKeyDictionary()


def _value_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_bytes_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes_sql("element", data_type.elementType)
        if element_size == _FIXED_WIDTH:
            return f"16L + {element_size} * coalesce(array_size({value_sql}), 0)"
        return f"16L + coalesce(aggregate({value_sql}, 0L, (held, element) -> held + {element_size}), 0)"
    if isinstance(data_type, MapType):
        keys_size = _value_bytes_sql(
            f"map_keys({value_sql})", ArrayType(data_type.keyType)
        )
        return f"{keys_size} + {_value_bytes_sql(f'map_values({value_sql})', ArrayType(data_type.valueType))}"
    return _FIXED_WIDTH


def row_bytes_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates the size in bytes of a row of ``df``."""
    return " + ".join(
        _value_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )


def _measures(df: DataFrame) -> list[Column]:
    return [
        F.expr("count(1) as `rows`"),
        F.expr(f"coalesce(sum({row_bytes_sql(df)}), 0) as bytes"),
    ]


def store_and_measure(
    materialize: Callable[[DataFrame], DataFrame], df: DataFrame
) -> DataFrame:
    """Return ``materialize(df)``, which must evaluate ``df`` once, and record its size."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_measures(df)))
    _SIZE_CACHE[materialized_df] = FrameSize(**observation.get)
    return materialized_df


def recorded_size(df: DataFrame) -> FrameSize | None:
    """Return the size recorded when this exact DataFrame was materialized, if any."""
    return _SIZE_CACHE.get(df)


def size_of(df: DataFrame) -> FrameSize:
    """Return the size of a DataFrame, scanning it if no size was recorded."""
    return recorded_size(df) or FrameSize(*df.select(*_measures(df)).first())
