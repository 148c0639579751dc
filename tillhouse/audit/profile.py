"""Per-load column profiling to detect source data drift before it reaches a mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.plans.bronze import record_fields


def profile_columns(source: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per load and column, plus blank count and max length for strings.

    All columns are unpivoted in a single scan, with one value column per data type to preserve the original types.
    """
    dtypes = {
        name: dtype for name, dtype in source.dtypes if name in record_fields(source)
    }
    value_cols = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(sorted({"string", *dtypes.values()}))
    }
    column_structs = [
        F.struct(
            F.lit(index).alias("column_no"),
            *[
                (
                    F.col(name) if dtype == source_dtype else F.lit(None).cast(dtype)
                ).alias(col)
                for dtype, col in value_cols.items()
            ],
        )
        for index, (name, source_dtype) in enumerate(dtypes.items())
    ]
    unpivoted = source.select("load_id", F.inline(F.array(*column_structs)))
    value_counts = unpivoted.groupBy(
        "load_id", "column_no", *value_cols.values()
    ).count()

    has_value = F.coalesce(
        *[F.when(F.col(col).isNotNull(), True) for col in value_cols.values()],
        F.lit(False),
    )
    string_value = F.col(value_cols["string"])
    row_count = F.col("count")
    is_string = F.get(
        F.lit([dtype == "string" for dtype in dtypes.values()]), "column_no"
    )
    profile = value_counts.groupBy("load_id", "column_no").agg(
        F.get(F.lit(list(dtypes)), "column_no").alias("column_name"),
        F.sum(row_count).alias("row_count"),
        sum_or_zero(F.when(~has_value, row_count)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.when(
            is_string, sum_or_zero(F.when(F.trim(string_value) == "", row_count))
        ).alias("blank_count"),
        F.max(F.length(string_value)).alias("max_length"),
    )
    return profile.drop("column_no")
