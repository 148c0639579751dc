"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap `value` as a top-level column that is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it, but not a generator's.
    """
    return F.explode(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it, even inside lambdas."""
    return F.transform(F.array(value), func)[0]
