"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Return ``value`` as a column that is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into the filter, which repeats a parse for
    every reference. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` computed once, even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
