"""Schema drift handling: undeclared JSON keys are stored as extra columns alongside the declared ones.

These columns hold JSON strings, so nested values and type changes are stored losslessly and can be read back with
`parse_json`. The JSON is canonicalized (sorted keys, normalized numbers) so equal values have equal hashes. The
original source key is kept in the column metadata.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.names import make_unique_name, snake_case
from tillhouse.sources.json_values import OTHER_KEYS, json_text_type
from tillhouse.storage import SchemaConflict, Table

logger = logging.getLogger(__name__)


def columns_by_key(schema: StructType) -> dict[str, str]:
    """Map each undeclared JSON key to its column name in a bronze or silver schema."""
    return {
        column.metadata["json_key"]: column.name
        for column in schema
        if "json_key" in column.metadata
    }


def expand_undeclared_keys(
    batch_df: DataFrame, table: Table, reserved: tuple[str, ...]
) -> DataFrame:
    """Expand the batch's map of undeclared keys, if present, into the matching existing or new columns of `table`.

    Name collisions are resolved with a suffix. Collisions and keys with mixed value types are logged as warnings.
    """
    if OTHER_KEYS not in batch_df.columns:
        return batch_df
    columns = columns_by_key(table.schema())
    if conflicting_cols := sorted(set(columns.values()).intersection(batch_df.columns)):
        raise SchemaConflict(
            f"Columns {conflicting_cols} of {table.path} hold JSON text and cannot be declared now"
        )
    entries_df = batch_df.select(F.explode(OTHER_KEYS).alias("field_name", "json"))
    if columns:
        entries_df = entries_df.union(listed(table.read()).dropna())
    # Safe to collect: one row per table column.
    key_types = (
        entries_df.groupBy("field_name")
        .agg(F.collect_set(json_text_type(F.col("json"))))
        .collect()
    )

    used_names = {*reserved, *batch_df.columns, *table.schema().names}
    for key, types in sorted(key_types):
        if key not in columns:
            columns[key] = make_unique_name(key, used_names)
            used_names.add(columns[key])
            if columns[key] != snake_case(key):
                logger.warning(
                    "Key %r collides with another name in %s and becomes %s",
                    key,
                    table.path,
                    columns[key],
                )
        if len(types) > 1:
            logger.warning(
                "Key %r of %s has values of mixed types: %s",
                key,
                table.path,
                ", ".join(sorted(types)),
            )
    extra_cols = [
        F.col(OTHER_KEYS)[key].alias(name, metadata={"json_key": key})
        for key, name in columns.items()
    ]
    return batch_df.select("*", *extra_cols).drop(OTHER_KEYS)


def listed(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot undeclared keys into one row of `id_cols`, `field_name` and `json` per non-null value.

    A record with no such values yields one row with null `field_name` and `json`.
    """
    map_args = [
        expr
        for key, name in columns_by_key(df.schema).items()
        for expr in (F.lit(key), F.col(name))
    ]
    non_null_map = F.map_filter(
        F.create_map(*map_args).cast("map<string,string>"),
        lambda _, value: value.isNotNull(),
    )
    return df.select(
        *id_cols, F.explode_outer(non_null_map).alias("field_name", "json")
    )


def typed(df: DataFrame) -> DataFrame:
    """Replace `json` with `text_value`, `number_value` and `flag_value`. All three are null for nested values."""
    json_col = F.col("json")
    json_type = json_text_type(F.col("json"))
    typed_cols = {
        "text_value": F.when(
            json_type == "string", F.parse_json(json_col).cast("string")
        ),
        "number_value": F.when(json_type == "number", json_col.cast("double")),
        "flag_value": F.when(json_type == "boolean", json_col == "true"),
    }
    return df.withColumns(typed_cols).drop("json")
