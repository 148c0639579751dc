"""Row numbers, running totals and forward fills that scale to groups of any size.

A plain window sends an entire group to one task. Here, rows are range-partitioned evenly by sort order, each partition
is processed independently, and one summary row per partition carries the running result into the next. The partitions
are checkpointed because their boundaries are sampled and could change on recomputation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize

Order = Sequence[Column | str]

_SLICE, _PLACE = "_slice", "_place"


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to aggregate a column over a window, over a whole partition, and across partition boundaries."""

    value: Column
    along: Callable[[Column], Column]
    per_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def total(value: Column) -> RunningAggregate:
    """Define a running sum of `value` up to and including each row, treating nulls as 0."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum,
        lambda prefix, local: F.zeroifnull(prefix) + F.zeroifnull(local),
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Define an aggregate for the latest non-null `value` up to and including each row."""
    return _last_value_aggregate(value, Window.currentRow)


def previous_non_null(value: Column) -> RunningAggregate:
    """Define an aggregate for the latest non-null `value` strictly before each row."""
    return _last_value_aggregate(value, -1)


def with_running(
    df: DataFrame, order: Order, by: Sequence[str] = (), **aggregates: RunningAggregate
) -> DataFrame:
    """Add the named running aggregates, computed in `order` within each `by` group.

    Rows that tie on `order` land in the same partition, so `order` should be nearly unique within a group.
    """
    partitioned = _range_partition(df, [*by, *order])
    prefix_window = (
        Window.partitionBy(*by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = (
        partitioned.groupBy(_SLICE, *by)
        .agg(
            *[
                spec.per_slice(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        .select(
            *[F.col(key).alias(f"_into_{key}") for key in (_SLICE, *by)],
            *[
                spec.along(F.col(name)).over(prefix_window).alias(f"_carried_{name}")
                for name, spec in aggregates.items()
            ],
            F.count("*").over(prefix_window).alias("_earlier_slices"),
        )
        .filter(F.col("_earlier_slices") > 0)
    )
    # Only a partition's first group can start in an earlier partition, so `prefixes` has at most one row per partition.
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_into_{key}")) for key in (_SLICE, *by)
    ]
    joined = partitioned.join(F.broadcast(prefixes), join_condition, "left")

    local_window = Window.partitionBy(_SLICE, *by).orderBy(_PLACE)
    results = []
    for name, spec in aggregates.items():
        local = spec.along(spec.value).over(
            local_window.rowsBetween(Window.unboundedPreceding, spec.last_row)
        )
        results.append(spec.combine(F.col(f"_carried_{name}"), local).alias(name))
    return joined.select(*df.columns, *results)


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at `start`."""
    return _add_global_row_numbers(
        _range_partition(df, order), output_col, start
    ).select(*df.columns, output_col)


def number_file_rows(scan: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a file scan from 1, in file name order. Files must not be split across partitions."""
    indexed = scan.select(
        "*",
        F.col("_metadata.file_name").alias(_SLICE),
        F.monotonically_increasing_id().alias(_PLACE),
    )
    return _add_global_row_numbers(materialize(indexed), output_col, 1).select(
        *scan.columns, output_col
    )


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
        )
    )


def _add_global_row_numbers(
    partitioned: DataFrame, output_col: str, start: int
) -> DataFrame:
    """Convert IDs that are consecutive within each partition into globally consecutive row numbers."""
    sizes = partitioned.groupBy(_SLICE).agg(
        F.count("*").alias("_rows"), F.min(_PLACE).alias("_first")
    )
    rows_before = F.sum("_rows").over(Window.orderBy(_SLICE)) - F.col("_rows")
    # One row per partition, regardless of table size.
    offsets = sizes.select(_SLICE, (rows_before - F.col("_first")).alias("_shift"))
    return partitioned.join(F.broadcast(offsets), _SLICE).withColumn(
        output_col, F.col(_PLACE) + F.col("_shift") + start
    )


def _last_value_aggregate(value: Column, frame_end: int) -> RunningAggregate:
    return RunningAggregate(
        value,
        along=lambda column: F.last(column, ignorenulls=True),
        per_slice=lambda column: F.max_by(
            column, F.when(column.isNotNull(), F.col(_PLACE))
        ),
        combine=lambda prefix, local: F.coalesce(local, prefix),
        last_row=frame_end,
    )
