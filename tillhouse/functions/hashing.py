"""The content hash that identifies a raw record in every layer."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Set explicitly so that hashes do not depend on the session configuration.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

PACKED_HASH = "_packed_hash"
ROW_PREFIX = "_row_prefix"
_HASH_BYTES = 16


def record_hash(fields: Iterable[str]) -> Column:
    """Return the MD5 hash of `fields`, serialised as JSON with sorted keys.

    Null fields are omitted, so existing hashes stay stable when a column is added to the source schema.
    """
    return F.md5(F.to_json(F.struct(*sorted(fields)), _JSON_OPTIONS))


def pack_hashes(rows: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Replace `hash_key`, if present, with the binary `PACKED_HASH`, since shuffle compression cannot shrink hex.

    Values that are not record hashes are padded beyond the hash length, so distinct keys never collide. A hash that
    can be recomputed from the row's `fields` is stored as empty bytes; the column then cannot be used as a key.
    """
    if ("hash_key", "string") not in rows.dtypes:
        return rows
    hash_key = F.col("hash_key")
    padded = F.concat(F.lit(bytes(_HASH_BYTES + 1)), hash_key.cast("binary"))
    packed = F.when(hash_key.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(hash_key)).otherwise(
        padded
    )
    if fields:
        packed = F.when(hash_key == record_hash(fields), F.lit(b"")).otherwise(packed)
    return rows.withColumn("hash_key", packed).withColumnRenamed(
        "hash_key", PACKED_HASH
    )


def unpack_hashes(rows: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Restore the `hash_key` column packed by `pack_hashes`."""
    if PACKED_HASH not in rows.columns:
        return rows
    packed = F.col(PACKED_HASH)
    unpadded = F.substr(packed, F.lit(_HASH_BYTES + 2)).cast("string")
    hash_key = F.when(
        F.length(packed) == _HASH_BYTES, F.lower(F.hex(packed))
    ).otherwise(unpadded)
    if fields:
        hash_key = F.when(F.length(packed) == 0, record_hash(fields)).otherwise(
            hash_key
        )
    return rows.withColumn(PACKED_HASH, hash_key).withColumnRenamed(
        PACKED_HASH, "hash_key"
    )


def shorten_row_ids(rows: DataFrame) -> DataFrame:
    """Where `row_id` ends with the row's `hash_key`, store its prefix in `ROW_PREFIX` and set `row_id` to null."""
    if not has_row_ids(rows.schema):
        return rows
    ends_with_hash = F.endswith("row_id", "hash_key")
    prefix = F.when(
        ends_with_hash, F.left("row_id", F.length("row_id") - F.length("hash_key"))
    )
    return rows.withColumns(
        {
            "row_id": F.when(ends_with_hash, None).otherwise(F.col("row_id")),
            ROW_PREFIX: prefix,
        }
    )


def restore_row_ids(rows: DataFrame) -> DataFrame:
    """Restore the `row_id` values shortened by `shorten_row_ids`."""
    if ROW_PREFIX not in rows.columns:
        return rows
    return rows.withColumn(
        "row_id", F.coalesce("row_id", F.concat(ROW_PREFIX, "hash_key"))
    ).drop(ROW_PREFIX)


def has_row_ids(schema: StructType) -> bool:
    return {"hash_key", "row_id"} <= {
        field.name for field in schema if field.dataType == StringType()
    }


def pack_lineage(rows: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Encode `hash_key` and `row_id` compactly to reduce shuffle size."""
    return pack_hashes(shorten_row_ids(rows), fields)


def unpack_lineage(rows: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Restore the `hash_key` and `row_id` columns packed by `pack_lineage`."""
    return restore_row_ids(unpack_hashes(rows, fields))
