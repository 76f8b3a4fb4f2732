"""Column expressions. All use Spark's built-in functions and run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can safely contain dots, spaces or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` uses it for every element."""
    return F.get(F.transform(F.array(value), lambda bound: fn(bound)), 0)


def evaluate_once(value: ColumnOrName) -> Column:
    """Wrap an expensive expression so downstream filters and projections do not recompute it.

    Catalyst inlines an ordinary expression into every predicate it pushes down, but does not
    inline the output of a generator.
    """
    return F.explode(F.array(value))


def evaluate_each_once(*columns: ColumnOrName) -> Column:
    """Like :func:`evaluate_once`, but for several named columns, with one output column each."""
    return F.inline(F.array(F.struct(*columns)))
