"""Exact quantile bands, such as quintiles, computed without sorting the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import running


def with_rank_bands(df: DataFrame, bands: int, **measures: Column) -> DataFrame:
    """Add a band from 1 to `bands` for each integer measure, based on the fraction of rows with a strictly lower value.

    Equal values get the same band. Only distinct values are ranked, and only each band's lower bound is collected
    to the driver, so rows are scored without a join. `df` is read three times.
    """
    row_count = df.count()
    values = df.select(*[value.alias(name) for name, value in measures.items()])
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = running.with_running(
        histogram, ["value"], by=["measure"], up_to=running.total(F.col("count"))
    )
    band = 1 + F.call_function(
        "div", bands * (F.col("up_to") - F.col("count")), F.lit(row_count)
    )
    lower_bounds = (
        ranked.groupBy("measure", band.alias("band"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def build_band_expr(name: str) -> Column:
        candidates = [
            F.when(measures[name] >= bound.value, bound.band)
            for bound in lower_bounds
            if bound.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *candidates))

    return df.withColumns({name: build_band_expr(name) for name in measures})
