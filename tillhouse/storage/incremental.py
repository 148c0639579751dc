"""Incremental updates to stored aggregates, without rescanning previously processed rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize
from tillhouse.storage.pointers import Progress
from tillhouse.storage.table import Table

Transform = Callable[[DataFrame], DataFrame]


class IdWatermark(NamedTuple):
    """The maximum ID in a table at a given version, or 0 if it had no IDs."""

    highest_id: int
    highest_id_version: int


def fold(
    table: Table,
    added: DataFrame,
    key: Sequence[str],
    combine: Transform,
    progress: Progress | None = None,
) -> int:
    """For each key in `added`, merge the new and existing rows with `combine` and upsert the result."""
    merged_df = combine(added)
    if table.exists():
        batch_df = materialize(merged_df)
        merged_df = combine(batch_df.unionByName(table.near(batch_df, key)))
    return table.upsert(merged_df, key, progress)


def aggregate_changes(
    table: Table,
    source: Table,
    key: Sequence[str],
    aggregate: Transform,
    combine: Transform,
) -> int:
    """Aggregate new rows from the append-only `source` table and merge them into `table` with `fold`.

    The source version is committed with the result, so each row is counted exactly once, even after a failure.
    """
    processed_version = table.progress("source")
    current_version = source.version()
    if processed_version and processed_version == current_version:
        return 0
    return fold(
        table,
        aggregate(source.changes(processed_version, current_version)),
        key,
        combine,
        {"source": current_version},
    )


def get_id_watermark(table: Table, id_col: str) -> IdWatermark:
    """Return the ID high watermark of an append-only table. Pass it as the `progress` of a write so that the next
    call scans only newer rows."""
    watermark = IdWatermark(*map(table.progress, IdWatermark._fields))
    current_version = table.version()
    if watermark.highest_id_version == current_version:
        return watermark
    previous_max_id = F.lit(
        watermark.highest_id if watermark.highest_id_version else None
    )
    (max_id,) = (
        table.changes(watermark.highest_id_version, current_version)
        .agg(F.greatest(F.max(id_col), previous_max_id))
        .first()
    )
    return IdWatermark(max_id or 0, current_version)
