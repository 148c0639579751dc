"""Customer data erasure. Hash-based merges would otherwise retain old customer versions indefinitely."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans import bronze, dimensions, gold
from tillhouse.session import run_in_parallel, materialize
from tillhouse.storage import Lake, Table
from tillhouse.storage.lake import AREAS

PERSONAL_COLUMNS = frozenset(
    {"customer", "email", "gender", "birth_date", "region", "neighborhood"}
)

_KEY = ("customer_id",)


def erase_customers(lake: Lake, customer_ids: DataFrame) -> list[str]:
    """Erase the given customers and return stale files and directories for the caller to delete.

    Their rows are deleted from every table with both `customer_id` and a PII column, including user-defined marts.
    The sales mart keeps its rows, with the PII columns set to null. Later loads skip these customers' records.
    The returned paths cover everything those tables no longer reference, including every file that still contains
    erased data. Safe to rerun after a failure.
    """
    ids_df = materialize(
        customer_ids.select(F.col("customer_id").cast("long")).dropna().distinct()
    )
    bronze.erased_customers(lake).insert_new(ids_df, _KEY)
    bronze_table = lake.bronze("customers")
    sightings = bronze.sightings(lake, "customers")
    dim_table = dimensions.table(lake, "customers")
    mart = lake.gold("sales")
    if sightings.exists():
        sightings.delete(
            materialize(bronze_table.near(ids_df, _KEY).select("hash_key")),
            bronze.HASH_KEY,
        )

    pii_tables = [
        table
        for area in AREAS
        for table in lake.tables(area).values()
        if _has_personal_data(table)
    ]
    delete_targets = [
        table for table in pii_tables if table.path not in (dim_table.path, mart.path)
    ]
    run_in_parallel(
        lake.spark, [partial(table.delete, ids_df, _KEY) for table in delete_targets]
    )
    if dim_table.exists():
        _redact_customer_attributes(dim_table, ids_df)
    if mart.exists():
        gold.refresh_sales(lake)
    affected_tables = [table for table in (*pii_tables, sightings) if table.exists()]
    return [
        path
        for table in affected_tables
        for path in table.unused_paths(table.version())
    ]


def _has_personal_data(table: Table) -> bool:
    columns = table.schema().names
    return "customer_id" in columns and not PERSONAL_COLUMNS.isdisjoint(columns)


def _redact_customer_attributes(dim_table: Table, ids_df: DataFrame) -> None:
    """Null out the customers' attributes but keep their IDs, so past and future sales still join into the mart."""
    unredacted_df = dim_table.near(ids_df, _KEY).filter(F.col("hash_key").isNotNull())
    dim_table.upsert(
        unredacted_df.select(*_KEY, *dimensions.ENTITY_KEY), dimensions.ENTITY_KEY
    )
