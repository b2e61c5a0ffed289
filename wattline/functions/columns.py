"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE expression from (condition, value) pairs. Chain `otherwise` for a non-null default."""
    (condition, value), *remaining_cases = cases
    expression = F.when(condition, value)
    for condition, value in remaining_cases:
        expression = expression.when(condition, value)
    return expression


def map_literal_values(value: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up a value in a small literal mapping, returning null if there is no match."""
    return case_when((column(value) == key, result) for key, result in mapping.items())


def latest_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the greatest `order_by`."""
    return F.max_by(value, F.when(column(value).isNotNull(), column(order_by)))


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use only as a top-level `select` column.

    Predicate pushdown inlines a column's expression into every downstream filter on it. Spark cannot
    do so across a generator, so this keeps expensive parsing from running several times per row.
    """
    return F.explode(F.array(value))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)
