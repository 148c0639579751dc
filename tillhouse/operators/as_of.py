"""As-of joins: match each row to the value in effect at its timestamp.

`changes` must have one row per non-null key and time, and use the same key and time column names as `df`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators import running
from tillhouse.operators.keyed import find_hot_keys, split_by_keys, with_own_shuffle
from tillhouse.session import materialize

# Maximum changes per key for the range join, which compares each row with every change of its key.
SHORT_HISTORY_THRESHOLD = 200


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add the non-null `value_col` from the latest change for each row's `key` at or before its `time_col`, if any.

    Keys with few changes use a range join. For the remaining keys, rows and changes are unioned and forward-filled,
    so the cost of a key that is hot on both sides is the sum of the row counts rather than their product.
    """
    changes = materialize(changes.select(key, time_col, value_col))
    hot_keys = find_hot_keys(changes, [key], short_history)
    cold_rows, hot_rows = split_by_keys(df, hot_keys, [key])
    cold_changes, hot_changes = split_by_keys(changes, hot_keys, [key])
    joined = as_of_range_join(cold_rows, cold_changes, key, time_col)
    if not hot_keys.isEmpty():
        joined = joined.unionByName(
            _forward_fill_join(hot_rows, hot_changes, key, time_col, value_col)
        )
    return joined.select(*df.columns, value_col)


def as_of_range_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str
) -> DataFrame:
    """As-of join on validity intervals, for keys known to have few changes. Adds all other columns of `changes`."""
    valid_until = F.lead(time_col).over(Window.partitionBy(key).orderBy(time_col))
    intervals = changes.withColumn("_until", valid_until).withColumnsRenamed(
        {key: "_key", time_col: "_from"}
    )
    in_interval = (F.col(time_col) >= F.col("_from")) & F.coalesce(
        F.col(time_col) < F.col("_until"), F.lit(True)
    )
    joined = df.join(
        with_own_shuffle(intervals, ["_key"]),
        (F.col(key) == F.col("_key")) & in_interval,
        "left",
    )
    return joined.drop("_key", "_from", "_until")


def _forward_fill_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    combined = df.withColumn("_tie", F.xxhash64(*df.columns)).unionByName(
        changes.withColumnRenamed(value_col, "_change"), allowMissingColumns=True
    )
    # A null `_tie` sorts a change before rows with the same timestamp; the hash spreads those rows across partitions.
    filled = running.with_running(
        combined,
        [time_col, "_tie"],
        by=[key],
        **{value_col: running.last_non_null(F.col("_change"))}
    )
    return filled.filter(F.col("_tie").isNotNull()).drop("_tie", "_change")
