"""Helpers that apply to columns of any type."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce, wraps
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, isnotnull, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def built_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize the expression that `function` builds when called with a column name.

    Each step of building an expression is a JVM call, which a stream would repeat per micro-batch.
    """
    cached_function = cache(function)

    @wraps(function)
    def wrapper(column: ColumnOrName, *args: object, **kwargs: object) -> Column:
        return (cached_function if isinstance(column, str) else function)(
            column, *args, **kwargs
        )

    return wrapper
