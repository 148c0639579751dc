"""Rejected row counts by source and reason."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_reason(rejected_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows per source and `reason`. A row with multiple reasons is counted once for each."""
    reasons = [
        df.select(
            F.lit(source).alias("source"),
            F.explode(F.split("reason", ", ")).alias("reason"),
        )
        for source, df in rejected_by_source.items()
    ]
    return (
        reduce(DataFrame.union, reasons)
        .groupBy("source", "reason")
        .agg(F.count("*").alias("rejected_rows"))
    )
