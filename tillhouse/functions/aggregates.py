"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
