"""Keyed operations that avoid sending a hot key to a single task, using map-side aggregation and skew joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

# Maximum number of IDs to broadcast: 40 MB of values, or a few hundred MB as a hash table.
MAX_BROADCAST_IDS = 5_000_000

# Broadcast limit for keys that may be strings.
BROADCAST_KEYS = 100_000


def broadcast_if_small(keys: DataFrame, max_rows: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Count `keys` and add a broadcast hint if it has at most `max_rows` rows.

    An empty input is returned with `limit(0)`, so the optimiser can eliminate every join against it.
    """
    row_count = keys.count()
    if row_count == 0:
        return keys.limit(0)
    return F.broadcast(keys) if row_count <= max_rows else keys


def find_hot_keys(frame: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than `threshold` rows, and their `count`. The result is usually small or empty."""
    return broadcast_if_small(
        materialize(frame.groupBy(*keys).count().filter(F.col("count") > threshold)),
        BROADCAST_KEYS,
    )


def split_by_keys(
    frame: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `frame` into (unmatched, matched) rows according to whether their keys appear in `lookup`."""
    unmatched, matched = (
        frame.join(lookup, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return with_own_shuffle(unmatched, keys), with_own_shuffle(matched, keys)


def with_own_shuffle(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prevent the next operator from reusing the partitioning of `frame` by `keys`.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a shuffle, and by
    default only if no later operator reuses the join's partitioning. Wrapping the keys in an identity expression
    before or after the join satisfies the respective condition, and adds no cost to a broadcast join.
    """
    return frame.withColumns({key: F.greatest(key, key) for key in keys})


def aggregate_by_key(
    frame: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, without blocking skew handling in a subsequent join."""
    grouped = (
        frame.groupBy(*keys).agg(*aggregates)
        if aggregates
        else frame.select(*keys).distinct()
    )
    return with_own_shuffle(grouped, keys)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: str = "record_no"
) -> DataFrame:
    """Return the row with the highest `order` for each key. Only exact duplicates may tie on `order`."""
    aggregates = [
        F.max_by(name, order).alias(name) for name in frame.columns if name not in keys
    ]
    return aggregate_by_key(frame, keys, *aggregates).select(*frame.columns)


def first_per_key(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest `order` for each key. Only exact duplicates may tie on `order`."""
    aggregates = [
        F.min_by(name, order).alias(name) for name in frame.columns if name not in keys
    ]
    return aggregate_by_key(frame, keys, *aggregates).select(*frame.columns)
