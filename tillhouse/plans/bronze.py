"""Bronze layer: stores each distinct source record once, keyed by its content hash.

Records are deduplicated, updates are stored alongside earlier versions, and stored records are never rewritten.
Each occurrence is logged in a narrow *sightings* table, from which `with_lineage` derives how often and how recently
a record arrived. Batches can therefore be split, replayed or late. This is the only layer that assigns lineage.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import (
    PACKED_HASH,
    pack_hashes,
    pack_lineage,
    record_hash,
    unpack_lineage,
)
from tillhouse.functions.names import normalize_columns
from tillhouse.plans import new_fields
from tillhouse.session import (
    IntermediateTables,
    run_in_parallel,
    materialize,
    sized_tasks,
)
from tillhouse.sources import documents, responses
from tillhouse.sources.database import Database
from tillhouse.sources.extract import Sources
from tillhouse.storage import Lake, Table

HASH_KEY = ("hash_key",)

# Ingestion metadata, not part of the record itself. Sales have only `load_id`. Feeds number their records across all
# loads. JSON sources number their responses or lines within a load, and the records within each of those from 1.
ARRIVAL_COLUMNS = ("load_id", "record_no", "record_position")

LINEAGE_COLUMNS = (
    "hash_key",
    "row_id",
    "first_load_id",
    "last_load_id",
    "copies",
    "record_no",
)


def run(lake: Lake, sources: Sources) -> int:
    """Merge each source into the bronze table of the same name and return the number of new records."""
    return sum(
        run_in_parallel(
            lake.spark, [partial(load, lake, name, df) for name, df in sources.items()]
        )
    )


def load(lake: Lake, name: str, delivered: DataFrame) -> int:
    """Merge a batch into one bronze table. `delivered` may span several loads and is read more than once."""
    table = lake.bronze(name)
    delivered = normalize_columns(delivered)
    if name == "customers":
        delivered = exclude_erased_customers(lake, delivered)
    delivered = new_fields.expand_undeclared_keys(
        delivered, table, reserved=ARRIVAL_COLUMNS + LINEAGE_COLUMNS
    )
    sightings_table = sightings(lake, name)
    range_col = "sale_id" if "sale_id" in delivered.columns else None
    with sized_tasks(delivered), IntermediateTables(lake.spark) as intermediates:
        unseen = _filter_unseen_rows(name, delivered, sightings_table, intermediates)
        records = build_raw_records(name, unseen).drop(
            "last_load_id", "copies", "record_no"
        )
        stage_records = partial(
            table.stage_new,
            records,
            HASH_KEY,
            span=range_col,
            source=unseen,
            hashed=record_fields(records),
        )
        stage_sightings = partial(
            sightings_table.stage_append,
            _build_sightings(unseen),
            key=HASH_KEY + ARRIVAL_COLUMNS,
        )
        staged_records, staged_sightings = run_in_parallel(
            lake.spark, [stage_records, stage_sightings]
        )
    # Publish records first: sightings determine which record is current, so they must never reference a missing one.
    inserted_count = staged_records.publish()
    staged_sightings.publish()
    return inserted_count


def load_json_sources(
    lake: Lake,
    answers: DataFrame,
    stock_lines: DataFrame,
    stock_load_id: int,
    other_keys: bool = False,
) -> int:
    """Merge the JSON sources into bronze: the stored responses from both endpoints and a stock export.

    If `other_keys` is set, undeclared JSON keys are kept as part of the record; see `new_fields`.
    """
    jobs = [
        partial(load_responses, lake, endpoint, answers, other_keys)
        for endpoint in responses.ENDPOINT_SCHEMAS
    ]
    jobs.append(
        partial(load_stock_export, lake, stock_lines, stock_load_id, other_keys)
    )
    return sum(run_in_parallel(lake.spark, jobs))


def load_responses(
    lake: Lake, endpoint: str, answers: DataFrame, other_keys: bool = False
) -> int:
    """Merge records from an endpoint's stored responses into its bronze table, and quarantine failed responses."""
    records, failed = responses.endpoint_records(answers, endpoint, other_keys)
    positioned_records = with_record_position(
        records, F.col("response_id"), F.col("position") + 1
    )
    writes = [
        partial(
            load,
            lake,
            endpoint,
            positioned_records.drop("position", *set(answers.columns) - {"load_id"}),
        ),
        partial(
            lake.rejected(f"{endpoint}_responses").insert_new, failed, ["response_id"]
        ),
    ]
    return run_in_parallel(lake.spark, writes)[0]


def load_stock_export(
    lake: Lake, lines: DataFrame, load_id: int, other_keys: bool = False
) -> int:
    """Merge the numbered lines of a stock export into the bronze stock table, and quarantine invalid lines."""
    valid, rejected = documents.parse_documents(
        with_load_id(lines, load_id), other_keys=other_keys
    )
    lake.rejected("stock_lines").insert_new(rejected, ["load_id", "line_no"])
    return load(
        lake,
        "stock",
        with_record_position(valid, F.col("line_no"), F.lit(1)).drop("line_no"),
    )


def load_database_sales(
    lake: Lake, database: Database, table: str, load_id: int
) -> int:
    """Merge a full extract of a database sales table into the bronze sales table."""
    return load(
        lake,
        "sales",
        with_load_id(
            materialize(database.read(lake.spark, table, split_by="sale_id")), load_id
        ),
    )


def with_load_id(df: DataFrame, load_id: int) -> DataFrame:
    """Add a constant `load_id` column."""
    return df.withColumn("load_id", F.lit(load_id).cast("long"))


def with_record_position(
    df: DataFrame, record_no: Column, position: Column
) -> DataFrame:
    """Add each record's position within its load, for sources without their own sequence numbers."""
    return df.withColumns({"record_no": record_no, "record_position": position})


def sightings(lake: Lake, name: str) -> Table:
    """Return a source's occurrence log: `hash_key`, `ARRIVAL_COLUMNS` (0 if not provided) and a `copies` count.

    Several rows may refer to the same record and position. Their `copies` are additive, so writes need no shuffle.
    """
    return lake.state(f"{name}_sightings")


def arrival_order() -> Column:
    """Return the sort key for sightings: feed records by sequence number, then JSON records by load and position."""
    json_load_id = F.when(F.col("record_position") > 0, F.col("load_id")).alias(
        "placed_load"
    )
    return F.struct(json_load_id, "record_no", "record_position", "load_id")


def with_lineage(lake: Lake, name: str, records: DataFrame) -> DataFrame:
    """Add `copies`, lowest `first_load_id`, and latest `last_load_id` and `record_no` to bronze or silver records."""
    latest_arrival = F.max(arrival_order())
    lineage = (
        pack_hashes(sightings(lake, name).read())
        .groupBy(PACKED_HASH)
        .agg(
            F.sum("copies"),
            F.min("load_id"),
            latest_arrival["load_id"],
            latest_arrival["record_no"],
        )
        .toDF(PACKED_HASH, "copies", "first_load_id", "last_load_id", "record_no")
    )
    # Use a left join so the optimiser can eliminate it when no lineage columns are used.
    return unpack_lineage(
        pack_lineage(records.drop("first_load_id")).join(lineage, PACKED_HASH, "left")
    )


def erased_customers(lake: Lake) -> Table:
    """Return the table of erased `customer_id` values, whose records must never be stored again."""
    return lake.state("erased_customers")


def exclude_erased_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    erased = erased_customers(lake)
    if not erased.exists():
        return customers
    return customers.join(erased.read(), "customer_id", "left_anti").select(
        *customers.columns
    )


def record_fields(df: DataFrame) -> list[str]:
    """Return the data columns of a source or layer table, excluding ingestion metadata and lineage."""
    return [
        name for name in df.columns if name not in ARRIVAL_COLUMNS + LINEAGE_COLUMNS
    ]


def build_raw_records(name: str, delivered: DataFrame) -> DataFrame:
    """Deduplicate a batch, normalise its column names to snake case and add batch-level lineage.

    Deduplication runs before hashing, so each distinct record is hashed only once.
    """
    delivered = normalize_columns(delivered)
    fields = _source_fields(name, delivered)
    if "record_no" in delivered.columns:
        last_seen_aggs = [
            F.max_by("load_id", "record_no").alias("last_load_id"),
            F.max("record_no").alias("record_no"),
        ]
    else:
        last_seen_aggs = [F.max("load_id").alias("last_load_id")]
    return (
        delivered.groupBy(*fields)
        .agg(
            F.count("*").alias("copies"),
            F.min("load_id").alias("first_load_id"),
            *last_seen_aggs,
        )
        .withColumn("hash_key", record_hash(fields))
        .withColumn("row_id", F.concat(F.lit(f"{name}:"), "hash_key"))
    )


def _source_fields(name: str, delivered: DataFrame) -> list[str]:
    fields = [column for column in delivered.columns if column not in ARRIVAL_COLUMNS]
    if reserved := set(fields) & set(LINEAGE_COLUMNS):
        raise ValueError(
            f"Source {name} uses column names that are reserved for lineage: {sorted(reserved)}"
        )
    return fields


def _filter_unseen_rows(
    name: str,
    delivered: DataFrame,
    sightings_table: Table,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the rows not yet in the sightings table. All other rows are already stored and can be skipped."""
    keyed_rows = delivered.withColumns(
        {"hash_key": record_hash(_source_fields(name, delivered)), **_place(delivered)}
    )
    unseen = sightings_table.lacking(
        keyed_rows,
        HASH_KEY + ARRIVAL_COLUMNS,
        span="load_id",
        hashed=record_fields(keyed_rows),
    )
    if unseen is keyed_rows:
        return delivered
    source_type_casts = {
        column: F.col(column).cast(dtype)
        for column, dtype in delivered.dtypes
        if column in ARRIVAL_COLUMNS
    }
    return intermediates.write(
        unseen.withColumns(source_type_casts).select(*delivered.columns)
    )


def _place(delivered: DataFrame) -> dict[str, Column]:
    return {
        name: (F.col(name) if name in delivered.columns else F.lit(0)).cast("long")
        for name in ARRIVAL_COLUMNS
    }


def _build_sightings(delivered: DataFrame) -> DataFrame:
    """Build one sighting per row. Identical sales in a load look like a replay, so only their first batch counts."""
    hashed = delivered.select(
        record_hash(record_fields(delivered)), *_place(delivered).values()
    )
    return hashed.toDF(*HASH_KEY, *ARRIVAL_COLUMNS).withColumn(
        "copies", F.lit(1).cast("long")
    )
