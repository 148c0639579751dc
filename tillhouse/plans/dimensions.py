"""Dimension tables holding the current silver record for each customer, product and stock position.

A row is written only when the current record for its key changes. Reloading an unchanged source therefore writes
nothing, and the gold stage can use each table's `changes` to determine what to recompute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import (
    PACKED_HASH,
    pack_hashes,
    pack_lineage,
    unpack_lineage,
)
from tillhouse.operators.keyed import BROADCAST_KEYS, last_per_key
from tillhouse.plans import bronze
from tillhouse.storage import Lake, Table

# Business key of each dimension. Records with a null in the first key column are ignored.
KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "stock": ("sku", "warehouse_location"),
}
# The business key serialized into one column, because the warehouse is nullable and table keys must not be null.
ENTITY_KEY = ("_thing",)


def table(lake: Lake, name: str) -> Table:
    return lake.state(f"current_{name}")


def read(lake: Lake, name: str, version: int | None = None) -> DataFrame:
    return table(lake, name).read(version).drop(*ENTITY_KEY)


def update_dimension(lake: Lake, name: str, sightings_version: int) -> int:
    """Upsert the latest record per key as of `sightings_version`. All sighted records must already be in silver."""
    dim_table = table(lake, name)
    key_cols = KEYS[name]
    last_version = dim_table.progress("sightings")
    if last_version == sightings_version:
        return 0
    sightings_df = _latest_sightings(
        bronze.sightings(lake, name), last_version, sightings_version
    )
    last_seen_df = (
        pack_hashes(sightings_df)
        .groupBy(PACKED_HASH)
        .agg(F.max(bronze.arrival_order()).alias("_arrival"))
    )
    if last_version and sightings_df.count() <= BROADCAST_KEYS:
        last_seen_df = F.broadcast(last_seen_df)
    silver_df = lake.silver(name).read().dropna(subset=key_cols[0])
    packed_df = pack_lineage(silver_df)
    # Wrap the non-key columns in a struct so the arrival order is shuffled once per record, not once per column.
    payload = F.struct(
        *[packed_df[column] for column in packed_df.columns if column not in key_cols]
    ).alias("_details")
    candidates_df = packed_df.join(last_seen_df, PACKED_HASH).select(
        *key_cols, payload, "_arrival"
    )
    latest_df = last_per_key(candidates_df, key_cols, order="_arrival").select(
        *key_cols, "_details.*"
    )
    if last_version:
        redelivered_df = pack_hashes(dim_table.read()).join(
            last_seen_df, PACKED_HASH, "left_semi"
        )
        latest_df = latest_df.join(redelivered_df, PACKED_HASH, "left_anti")
    changed_df = unpack_lineage(latest_df).select(
        *silver_df.columns, F.to_json(F.struct(*key_cols)).alias(*ENTITY_KEY)
    )
    return dim_table.upsert(changed_df, ENTITY_KEY, {"sightings": sightings_version})


def _latest_sightings(sightings: Table, last_version: int, version: int) -> DataFrame:
    """Return the new sightings, plus any existing ones ordered after the earliest of them (late-arriving data).

    The result includes the latest sighting of every entity it covers. The filter prunes files from older loads.
    """
    sightings_df = sightings.read(version)
    if not last_version:
        return sightings_df
    (earliest,) = (
        sightings.changes(last_version, version)
        .agg(F.min(bronze.arrival_order()))
        .first()
    )
    if earliest is None:
        return sightings_df.limit(0)
    has_position = F.col("record_position") > 0
    if earliest.placed_load is None:
        return sightings_df.filter(
            has_position | (F.col("record_no") >= earliest.record_no)
        )
    return sightings_df.filter(has_position & (F.col("load_id") >= earliest.load_id))
