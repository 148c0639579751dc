"""Change history of customers, products and stock documents, derived from full source snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.keyed import last_per_key
from tillhouse.plans.bronze import record_fields


def get_latest_per_load(feed: DataFrame, id_column: str) -> DataFrame:
    """Return the latest record for each id and load, excluding null ids."""
    return last_per_key(
        feed.filter(F.col(id_column).isNotNull()), [id_column, "load_id"]
    )


def build_scd2_history(
    feed: DataFrame, id_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever an id's `tracked_columns` change.

    A version is valid from `from_load_id` (inclusive) to `to_load_id` (exclusive); loads without the id leave it open.
    """
    id_window = Window.partitionBy(id_column).orderBy("load_id")
    values = F.struct(*tracked_columns)
    flagged = get_latest_per_load(feed, id_column).withColumn(
        "same", values.eqNullSafe(F.lag(values).over(id_window))
    )
    return flagged.filter(~F.col("same")).select(
        id_column,
        F.row_number().over(id_window).alias("version_no"),
        *tracked_columns,
        F.col("load_id").alias("from_load_id"),
        F.lead("load_id").over(id_window).alias("to_load_id"),
    )


def diff_loads(feed: DataFrame, id_column: str) -> DataFrame:
    """Return the ids 'added', 'edited' or 'removed' between consecutive loads, with the changed columns for edits."""
    fields = sorted(record_fields(feed))
    # The unpartitioned window is safe: it sees only one row per load, regardless of feed size.
    load_window = Window.orderBy("load_id")
    adjacent_loads = {
        "load_before": F.lag("load_id").over(load_window),
        "load_after": F.lead("load_id").over(load_window),
    }
    loads = feed.select("load_id").distinct().withColumns(adjacent_loads)

    id_window = Window.partitionBy(id_column).orderBy("load_id")
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(id_window)), name)
        for name in fields
    ]
    occurrences = get_latest_per_load(feed, id_column).select(
        "load_id",
        F.col(id_column).cast("string").alias("entity_id"),
        F.lag("load_id").over(id_window).alias("seen_before"),
        F.lead("load_id").over(id_window).alias("seen_after"),
        F.concat_ws(",", *changed_columns).alias("differing"),
    )
    in_previous_load = F.col("seen_before") == F.col("load_before")
    changes = occurrences.join(loads, "load_id").select(
        "entity_id",
        "differing",
        F.when(
            ~F.col("seen_before").eqNullSafe(F.col("load_before")), F.col("load_id")
        ).alias("added"),
        F.when(in_previous_load & (F.col("differing") != ""), F.col("load_id")).alias(
            "edited"
        ),
        F.when(
            ~F.col("seen_after").eqNullSafe(F.col("load_after")), F.col("load_after")
        ).alias("removed"),
    )
    return (
        changes.unpivot(
            ["entity_id", "differing"],
            ["added", "edited", "removed"],
            "change_kind",
            "load_id",
        )
        .filter(F.col("load_id").isNotNull())
        .withColumn(
            "changed_columns",
            F.when(F.col("change_kind") == "edited", F.col("differing")),
        )
        .select("load_id", "entity_id", "change_kind", "changed_columns")
    )
