"""Schema inference and evolution for JSON records with no declared schema.

A key's type is inferred from all values seen so far. Integers widen to 'double' when a fractional value appears;
any other mix of types is permanently marked as a 'conflict'.
"""

import logging
from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tillhouse.functions.names import (
    make_unique_name,
    snake_case,
    snake_case_of,
    disambiguate_name,
)
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.session import empty_frame, run_in_parallel
from tillhouse.sources import json_values, responses
from tillhouse.storage import Lake, Table

CONFLICT = "conflict"

# Order matters: a key's type is inferred from just the min and max index of its value types.
_KINDS = ("bigint", "double", "string", "boolean", "nested")

logger = logging.getLogger(__name__)


class _StoredKey(NamedTuple):
    column: str
    json_key: str
    data_type: str

    def typed(self, value: Column) -> Column:
        """Cast to the storage type. Nested and conflicting values use variant, which preserves each value's type."""
        storage_type = (
            "variant" if self.data_type in ("nested", CONFLICT) else self.data_type
        )
        return value.cast(storage_type).alias(self.column, metadata=self._asdict())


def parse_valid_responses(df: DataFrame) -> DataFrame:
    """Parse responses once for reuse, returning `endpoint`, `load_id` and `objects` for the valid ones."""
    parsed_df = json_values.materialize_json(
        responses.with_objects(df).select("endpoint", "load_id", "objects")
    )
    return parsed_df.filter(F.col("objects").isNotNull())


def key_names(parsed_df: DataFrame) -> DataFrame:
    """Return each endpoint's JSON keys with their normalized column names, flagging name collisions."""
    keys_df = (
        _fields(parsed_df)
        .filter(F.col("field_name").isNotNull())
        .groupBy("endpoint", F.col("field_name").alias("raw_name"))
        .agg(F.count("*").alias("record_count"))
        .withColumn("column_name", snake_case_of(F.col("raw_name")))
    )
    names_df = aggregate_by_key(
        keys_df,
        ["endpoint", "column_name"],
        (F.count("record_count") > 1).alias("collides"),
    )
    return keys_df.join(names_df, ["endpoint", "column_name"]).select(
        "endpoint", "raw_name", "column_name", "record_count", "collides"
    )


def schema_history(lake: Lake, endpoints: Iterable[str]) -> DataFrame:
    """Return each endpoint's fields after each load, with their data type, `is_new` flag and non-null count."""
    schema = "endpoint string, load_id bigint, field_name string, data_type string, is_new boolean"

    def build_history(endpoint: str) -> DataFrame:
        table, rows, known = lake.bronze(_table_name(endpoint)), [], {}
        for version in range(1, table.version() + 1):
            load_id, keys = table.progress("load_id", version), _stored_keys(
                table, version
            )
            rows += [
                (endpoint, load_id, name, key.data_type, name not in known)
                for name, key in keys.items()
            ]
            known = keys
        non_null_keys = F.array(
            *[F.when(F.isnotnull(key.column), name) for name, key in known.items()]
        ).cast("array<string>")
        fields_df = table.read().select(
            "load_id", F.explode(F.array_compact(non_null_keys)).alias("field_name")
        )
        history_df = lake.spark.createDataFrame(rows, schema)
        counts_df = history_df.join(
            fields_df.groupBy(*fields_df.columns).count(), fields_df.columns, "left"
        )
        return counts_df.select(*history_df.columns, F.zeroifnull("count"))

    return reduce(
        DataFrame.union,
        map(build_history, endpoints),
        empty_frame(lake.spark, f"{schema}, filled bigint"),
    )


def store_endpoints(lake: Lake, parsed_df: DataFrame) -> dict[str, list[str]]:
    """Write each endpoint's records to the bronze table `api_<endpoint>`, one load at a time.

    Returns the keys with type conflicts for each endpoint.
    """

    def store_endpoint(endpoint: str, load_ids: list[int]) -> tuple[str, list[str]]:
        table = lake.bronze(_table_name(endpoint))
        for load_id in sorted(load_ids):
            store_load(
                table,
                parsed_df.filter(
                    (F.col("endpoint") == endpoint) & (F.col("load_id") == load_id)
                ),
                load_id,
            )
        conflicts = conflicting_keys(table)
        if conflicts:
            logger.warning(
                "Endpoint %s delivers values of conflicting types for %s",
                endpoint,
                conflicts,
            )
        return endpoint, conflicts

    loads = parsed_df.groupBy("endpoint").agg(F.collect_set("load_id")).collect()
    return dict(
        run_in_parallel(
            lake.spark,
            [partial(store_endpoint, *endpoint_loads) for endpoint_loads in loads],
        )
    )


def store_load(table: Table, parsed_df: DataFrame, load_id: int) -> None:
    """Write one load's records to a table unless already processed. New columns are null for existing rows."""
    if table.exists() and load_id <= table.progress("load_id"):
        return
    stored_keys = _stored_keys(table)
    merged_keys = dict(stored_keys)
    for json_key, data_type in _infer_key_types(parsed_df):
        if json_key in stored_keys:
            merged_keys[json_key] = stored_keys[json_key]._replace(
                data_type=_merge_types(stored_keys[json_key].data_type, data_type)
            )
        else:
            used_names = {"load_id", *(key.column for key in merged_keys.values())}
            merged_keys[json_key] = _StoredKey(
                make_unique_name(json_key, used_names), json_key, data_type
            )

    objects_df = parsed_df.select("load_id", F.explode("objects").alias("_object"))
    variant_map = F.transform_values(
        "_object", lambda _, value: json_values.cast_variant(value, VariantType())
    )
    typed_cols = [
        key.typed(F.col("_object")[key.json_key]) for key in merged_keys.values()
    ]
    new_df = objects_df.withColumn("_object", variant_map).select(
        "load_id", *typed_cols
    )
    if all(key == merged_keys[json_key] for json_key, key in stored_keys.items()):
        table.append(new_df, {"load_id": load_id})
    else:
        recast_cols = [
            merged_keys[json_key].typed(F.col(key.column))
            for json_key, key in stored_keys.items()
        ]
        existing_df = table.read().select("load_id", *recast_cols)
        table.replace(
            new_df.unionByName(existing_df, allowMissingColumns=True),
            {"load_id": load_id},
        )


def conflicting_keys(table: Table) -> list[str]:
    return sorted(
        key.json_key
        for key in _stored_keys(table).values()
        if key.data_type == CONFLICT
    )


def _fields(parsed_df: DataFrame) -> DataFrame:
    """Explode objects into one row per key with its type index. An empty response yields one row with a null key."""
    objects_df = parsed_df.select(
        "endpoint", "load_id", F.explode_outer("objects").alias("object")
    )
    fields_df = objects_df.select(
        "endpoint", "load_id", F.explode_outer("object").alias("field_name", "value")
    )
    return fields_df.withColumn(
        "kind",
        F.array_position(F.lit(list(_KINDS)), json_values.variant_type(F.col("value"))),
    )


def _kind_range() -> list[Column]:
    return [F.min("kind").alias("lowest"), F.max("kind").alias("highest")]


def _infer_data_type(min_index: Column, max_index: Column) -> Column:
    widest_type = F.element_at(F.lit(list(_KINDS)), max_index.cast("int"))
    return F.when(
        (min_index == max_index) | (widest_type == "double"), widest_type
    ).otherwise(CONFLICT)


def _merge_types(stored_type: str, incoming_type: str) -> str:
    if stored_type == incoming_type:
        return stored_type
    return (
        "double" if {stored_type, incoming_type} == {"bigint", "double"} else CONFLICT
    )


def _infer_key_types(parsed_df: DataFrame) -> list[tuple[str, str]]:
    """Infer the type of every key with a non-null value in `parsed_df`. Each of these keys becomes a column."""
    ranges_df = (
        _fields(parsed_df)
        .groupBy("field_name")
        .agg(*_kind_range())
        .filter(F.col("lowest").isNotNull())
    )
    return sorted(
        ranges_df.select(
            "field_name", _infer_data_type(F.col("lowest"), F.col("highest"))
        ).collect()
    )


def _stored_keys(table: Table, version: int | None = None) -> dict[str, _StoredKey]:
    column_metadata = [
        column.metadata for column in table.schema(version) if column.metadata
    ]
    return {
        metadata["json_key"]: _StoredKey(**metadata) for metadata in column_metadata
    }


def _table_name(endpoint: str) -> str:
    name = f"api_{endpoint}"
    return name if name == snake_case(name) else disambiguate_name(name)
