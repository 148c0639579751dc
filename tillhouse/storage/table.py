"""A Parquet table with the write modes that the layers need: append, insert if new, upsert, delete and replace.

Each write creates a new folder and then commits by publishing a pointer, so every read is a plain scan.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace as amended
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import bits
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.hashing import (
    PACKED_HASH,
    ROW_PREFIX,
    has_row_ids,
    pack_hashes,
    pack_lineage,
    record_hash,
    restore_row_ids,
    shorten_row_ids,
    unpack_lineage,
)
from tillhouse.operators.keyed import BROADCAST_KEYS, broadcast_if_small
from tillhouse.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    IntermediateTables,
    empty_frame,
    materialize,
    using_settings,
)
from tillhouse.storage.files import Folder, numbered
from tillhouse.storage.pointers import Pointer, PointerStore, Progress

# Broadcast a batch's keys up to this size to avoid shuffling the stored rows.
BROADCAST_BYTES = 32 << 20

# Internal column holding the table version that wrote each row.
_VERSION = "_version"

# A row position packs the file id into the high bits and the row index into the low _ROW_BITS bits.
_ROW_BITS = 38
_WORD_BITS = 6

# Hashes dominate a layer's size. Snappy and dictionary encoding do not compress them; zstd level 1 halves them.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#hash_key": "false",
    "parquet.enable.dictionary#row_id": "false",
}


class SchemaConflict(ValueError):
    """Raised when the incoming schema is incompatible with the table schema."""


class StagedWrite(NamedTuple):
    """An uncommitted write. `publish` makes it visible to readers and returns the number of rows added."""

    publish: Callable[[], int]


class _Keys(NamedTuple):
    """A batch's keys, their estimated size in bytes and the min/max of the batch's `span` column."""

    rows: DataFrame
    span: str | None
    size: int
    low: object
    high: object

    @staticmethod
    def measures(key: Sequence[str], span: str | None) -> list[Column]:
        size = F.octet_length(
            F.concat_ws("", *[F.col(name).cast("string") for name in key])
        ) + 16 * len(key)
        span_col = F.col(span) if span else F.lit(0)
        return [
            F.zeroifnull(F.sum(size)).alias("size"),
            F.min(span_col).alias("low"),
            F.max(span_col).alias("high"),
        ]

    @classmethod
    def of(cls, batch: DataFrame, key: Sequence[str], span: str | None) -> "_Keys":
        return cls(
            batch.select(*key), span, *batch.agg(*cls.measures(key, span)).first()
        )

    def found_in(self, stored: DataFrame) -> DataFrame:
        if not self.size:
            return stored.limit(0)
        return self.joined_to(
            _filter_to_range(stored, self.span, self.low, self.high), "left_semi"
        )

    def joined_to(self, stored: DataFrame, how: str) -> DataFrame:
        keys = (
            F.broadcast(self.rows)
            if self.size <= BROADCAST_BYTES
            else self.rows.distinct()
        )
        return stored.join(keys, self.rows.columns, how).select(*stored.columns)


class Table:
    """A versioned, single-writer table. Writes create it, add new columns and return the number of rows added.

    A write may include `progress`, the source table versions it has processed. Progress is committed together
    with the rows, so a job can read only the `changes` of its inputs and process each exactly once.

    In key lookups, `span` may name an id column that is determined by the key and that the files are ordered by,
    through `sort_by` or because it increases over time. Data outside the batch's range of that column is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = tuple(partition_by)
        self._sort_by = tuple(sort_by)
        self._pointers = PointerStore(spark, self.path)

    def version(self) -> int:
        """Return the number of writes that changed the table, or 0 if it does not exist."""
        return self._pointers.latest_version()

    def exists(self) -> bool:
        return self.version() > 0

    def progress(self, source: str, version: int | None = None) -> int:
        """Return the last processed version of `source`, or 0 if there is none."""
        return self._pointer(version).progress.get(source, 0)

    def has_taken_in(self, progress: Progress) -> bool:
        """Return whether the table reflects exactly these source versions."""
        return progress.items() <= self._pointer().progress.items()

    def schema(self, version: int | None = None) -> StructType:
        """Return the table schema, which is empty if the table does not exist."""
        return self._pointer(version).schema

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot of the latest or given version. Later writes do not affect it."""
        return self.changes(0, version)

    def changes(self, since: int, version: int | None = None) -> DataFrame:
        """Return the rows of `read(version)` that were written after version `since`."""
        pointer = self._existing_pointer(version)
        rows = self._scan(
            pointer,
            [path for path in pointer.paths if path > _folder_prefix(since + 1)],
        )
        return (rows.filter(F.col(_VERSION) > since) if since else rows).drop(_VERSION)

    def near(
        self,
        batch: DataFrame,
        key: Sequence[str],
        span: str | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Return the stored rows whose key occurs in `batch`. Evaluates `batch` twice."""
        return _Keys.of(batch, key, span).found_in(self.read(version))

    def lacking(
        self,
        rows: DataFrame,
        key: Sequence[str],
        span: str | None = None,
        source: DataFrame | None = None,
        hashed: Sequence[str] = (),
    ) -> DataFrame:
        """Anti-join `rows` against the stored keys. Return `rows` itself if nothing is stored in its `span` range.

        Collecting statistics takes an extra pass over `rows`, or over the `source` it was reduced from, if given.
        If the key includes a `hash_key` that is the `record_hash` of the `hashed` columns, that hash is not shuffled.
        """
        pointer = self._pointer()
        if not pointer.paths:
            return rows
        key_schema = StructType(
            [column for column in rows.schema if column.name in (*key, span)]
        )
        stored = self._scan(
            amended(pointer, schema=_merge_schemas(pointer.schema, key_schema)),
            pointer.paths,
        )
        span_col = F.col(span) if span else F.lit(0)
        count, low, high = (
            (source or rows).agg(F.count("*"), F.min(span_col), F.max(span_col)).first()
        )
        known = pack_hashes(_filter_to_range(stored, span, low, high).select(*key))
        if not count or known.isEmpty():
            return rows
        if hashed and count > BROADCAST_KEYS:
            return _exclude_known_hashes(rows, known, hashed)
        # Prevent the join from being pushed below an aggregation, where -0.0 would not match the stored 0.0.
        batch = rows.withColumn(key[0], evaluate_once(F.col(key[0])))
        batch = pack_hashes(batch) if "row_id" in key else pack_lineage(batch)
        if count <= BROADCAST_KEYS:
            known = F.broadcast(
                known.join(
                    F.broadcast(batch.select(*known.columns)),
                    known.columns,
                    "left_semi",
                )
            )
        return unpack_lineage(batch.join(known, known.columns, "left_anti")).select(
            *rows.columns
        )

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        pointer = self._pointer()
        if not pointer.version:
            self._switch(pointer, schema=empty_frame(self.spark, schema).schema)

    def append(self, rows: DataFrame, progress: Progress | None = None) -> int:
        return self.stage_append(rows, progress).publish()

    def stage_append(
        self, rows: DataFrame, progress: Progress | None = None, key: Sequence[str] = ()
    ) -> StagedWrite:
        """Stage an `append`, failing if any `key` column contains a null."""
        return self._stage(self._pointer(), rows, progress, key)

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> int:
        """Overwrite the table with `rows`, even if `rows` is empty."""
        return self._stage(
            amended(self._pointer(), schema=StructType(), paths=()), rows, progress
        ).publish()

    def insert_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        progress: Progress | None = None,
        span: str | None = None,
    ) -> int:
        """Append the rows whose key is not stored yet. `rows` must be unique by `key`."""
        return self.stage_new(rows, key, progress, span).publish()

    def stage_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        progress: Progress | None = None,
        span: str | None = None,
        source: DataFrame | None = None,
        hashed: Sequence[str] = (),
    ) -> StagedWrite:
        """Stage an `insert_new`, so that several tables can be written in parallel and committed in order.

        See `lacking` for `source` and `hashed`. Passing `source` avoids materializing `rows`.
        """
        pointer = self._pointer()
        if pointer.paths:
            rows = self.lacking(
                rows if source else materialize(rows), key, span, source, hashed
            )
        return self._stage(pointer, rows, progress, key)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        progress: Progress | None = None,
        span: str | None = None,
    ) -> int:
        """Insert `rows`, replacing all stored rows with the same key. Keys must not be null.

        Only files containing matching rows are rewritten. All other files and partitions are left untouched.
        """
        return self._stage(
            self._pointer(), rows, progress, key, span, replaces=True
        ).publish()

    def delete(self, batch: DataFrame, key: Sequence[str]) -> None:
        """Delete the rows whose key occurs in `batch`. Their old files become `unused_paths`."""
        pointer = self._existing_pointer()
        self._switch(
            pointer, paths=self._paths_without(pointer, _Keys.of(batch, key, None))
        )

    def compact(self) -> None:
        """Compact the files of many small writes into one folder without changing any rows."""
        pointer = self._existing_pointer()
        if len(pointer.paths) > 1:
            rows = self._scan(pointer, pointer.paths).hint(
                "rebalance", *pointer.partition_by
            )
            self._switch(pointer, paths=self._save(pointer, rows)[0])

    def unused_paths(self, oldest_version: int) -> list[str]:
        """List folders and files not referenced by `oldest_version` or later, for a retention job to remove."""
        pointer = self._existing_pointer(oldest_version)
        names = Folder(self.spark, f"{self.path}/data").names()
        unused = {name for name in names if name < _folder_prefix(oldest_version + 1)}
        partly_used = {path.partition("/")[0] for path in pointer.paths if "/" in path}
        unused = (unused - partly_used | self._files(pointer, partly_used)).difference(
            pointer.paths
        )
        return [f"{self.path}/data/{path}" for path in sorted(unused)]

    def _pointer(self, version: int | None = None) -> Pointer:
        version = self.version() if version is None else version
        if version:
            return self._pointers.read(version)
        if set(Folder(self.spark, self.path).names()) - {"pointers", "data"}:
            raise FileExistsError(f"{self.path} holds files that are not a table")
        return Pointer(partition_by=self._partition_by)

    def _existing_pointer(self, version: int | None = None) -> Pointer:
        pointer = self._pointer(version)
        if not pointer.version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return pointer

    def _switch(self, base: Pointer, **updates: object) -> None:
        if amended(base, **updates) != base:
            self._pointers.publish(amended(base, version=base.version + 1, **updates))

    def _scan(self, pointer: Pointer, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(pointer.schema)).add(_VERSION, "long")
        if not paths:
            return empty_frame(self.spark, schema)
        file_schema = (
            StructType(list(schema)).add(ROW_PREFIX, "string")
            if has_row_ids(schema)
            else schema
        )
        reader, paths = self.spark.read.schema(file_schema), [
            f"{self.path}/data/{path}" for path in paths
        ]
        if pointer.partition_by:
            return restore_row_ids(
                reader.option("basePath", f"{self.path}/data").parquet(*paths)
            ).select(*schema.names)
        return restore_row_ids(reader.parquet(*paths))

    def _files(self, pointer: Pointer, folders: set[str]) -> set[str]:
        return set(
            map(_relative_data_path, self._scan(pointer, sorted(folders)).inputFiles())
        )

    def _stage(
        self,
        base: Pointer,
        rows: DataFrame,
        progress: Progress | None,
        key: Sequence[str] = (),
        span: str | None = None,
        replaces: bool = False,
    ) -> StagedWrite:
        evolved = amended(base, schema=_merge_schemas(base.schema, rows.schema))
        null_keys = F.count_if(
            reduce(or_, [F.col(name).isNull() for name in key], F.lit(False))
        )
        metrics = _Keys.measures(key, span) if replaces and base.paths else []
        versioned = rows.withColumn(_VERSION, F.lit(base.version + 1).cast("long"))
        new_paths, row_count, null_count, *key_stats = self._save(
            base, versioned, null_keys.alias("keyless"), *metrics
        )
        if null_count:
            raise ValueError(
                f"{null_count} rows for {self.path} have a null in the key {list(key)}"
            )

        paths = base.paths
        if key_stats:
            paths = self._paths_without(
                evolved,
                _Keys(self._scan(evolved, new_paths).select(*key), span, *key_stats),
            )
        merged_progress = {**base.progress, **(progress or {})}

        def publish() -> int:
            self._switch(
                base,
                schema=evolved.schema,
                paths=paths + new_paths,
                progress=merged_progress,
            )
            return row_count

        return StagedWrite(publish)

    def _paths_without(self, base: Pointer, keys: _Keys) -> tuple[str, ...]:
        """Rewrite the files containing `keys` without the matching rows, and return the table's updated paths."""
        if not (base.paths and keys.size):
            return base.paths
        with using_settings(self.spark, SHUFFLE_CLEANUP_SETTINGS), IntermediateTables(
            self.spark
        ) as steps:
            is_small = keys.size <= BROADCAST_BYTES
            affected, retained = (
                self._split_by_key(base, keys)
                if is_small
                else self._split_by_place(base, keys, steps)
            )
            if not affected:
                return base.paths
            # Retained rows keep their file order, so sorting them again would only cause a spill.
            rewritten, _ = self._save(base, retained, sort=False)
        folders = {file.partition("/")[0] for file in affected}.intersection(base.paths)
        return (
            *sorted(
                (set(base.paths) - folders | self._files(base, folders)) - affected
            ),
            *rewritten,
        )

    def _split_by_key(self, base: Pointer, keys: _Keys) -> tuple[set[str], DataFrame]:
        """Return the files containing any of `keys` and the non-matching rows in those files."""
        stored = self._scan(base, base.paths).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        # Safe to collect: at most one row per file, and the driver already holds the file list.
        affected = {
            _relative_data_path(file)
            for (file,) in keys.found_in(stored).select("_file").distinct().collect()
        }
        return affected, keys.joined_to(self._scan(base, sorted(affected)), "left_anti")

    def _split_by_place(
        self, base: Pointer, keys: _Keys, steps: IntermediateTables
    ) -> tuple[set[str], DataFrame]:
        """Like `_split_by_key`, for keys too large to broadcast. Shuffles only keys; a bitmap marks deleted rows."""
        file = F.col("_metadata.file_path").alias("_file")
        position = F.col("_place")
        word = F.shiftright(position, _WORD_BITS).alias("_word")
        bit = bits.single_bit(position % bits.WORD_BITS)
        stored = _filter_to_range(
            self._scan(base, base.paths), keys.span, keys.low, keys.high
        )
        files = [name for (name,) in stored.select(file).distinct().collect()]
        if not files:
            return set(), stored.limit(0)
        file_ids = F.broadcast(
            self.spark.createDataFrame(
                pa.table({"_file": files, "_number": range(len(files))})
            )
        )

        def with_position(rows: DataFrame) -> DataFrame:
            indexed = rows.select(
                "*", file, F.col("_metadata.row_index").alias("_place")
            ).join(file_ids, "_file")
            return indexed.withColumn(
                "_place", F.shiftleft("_number", _ROW_BITS) + position
            )

        packed_keys = pack_hashes(keys.rows)
        matched = pack_hashes(
            with_position(stored).select(*keys.rows.columns, position)
        ).join(packed_keys, packed_keys.columns, "left_semi")
        masks = steps.write(matched.groupBy(word).agg(F.bit_or(bit).alias("_mask")))
        affected_ids = (
            masks.select(F.shiftright("_word", _ROW_BITS - _WORD_BITS))
            .distinct()
            .collect()
        )
        affected = {_relative_data_path(files[file_id]) for (file_id,) in affected_ids}
        if not affected:
            return affected, stored.limit(0)
        rows = with_position(self._scan(base, sorted(affected))).select("*", word)
        masked = rows.join(broadcast_if_small(masks), "_word", "left")
        return affected, masked.filter(
            F.zeroifnull("_mask").bitwiseAND(bit) == 0
        ).select(*stored.columns)

    def _save(
        self, base: Pointer, rows: DataFrame, *metrics: Column, sort: bool = True
    ) -> tuple:
        """Write a new folder and return its paths (empty if it has no rows), row count and observed `metrics`."""
        folder = f"{_folder_prefix(base.version + 1)}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        rows = shorten_row_ids(
            rows.observe(observation, F.count("*").alias("rows"), *metrics)
        )
        if sort and (
            sort_columns := [name for name in self._sort_by if name in rows.columns]
        ):
            rows = rows.sortWithinPartitions(*base.partition_by, *sort_columns)
        writer = rows.write.options(**_PARQUET_OPTIONS)
        with using_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            writer.parquet(
                f"{self.path}/data/{folder}", partitionBy=base.partition_by or None
            )
        return (folder,) if observation.get["rows"] else (), *observation.get.values()


def _filter_to_range(
    stored: DataFrame, span: str | None, low: object, high: object
) -> DataFrame:
    return (
        stored.filter(F.col(span).between(low, high) | F.col(span).isNull())
        if span
        else stored
    )


def _exclude_known_hashes(
    rows: DataFrame, known: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the `rows` that match none of the `known` packed keys.

    The join key is a four-byte tag instead of the full hash, which is recomputed and compared when tags match.
    """
    tagged = (
        shorten_row_ids(rows)
        .withColumn("_tag", evaluate_once(F.hash(F.unhex("hash_key"))))
        .drop("hash_key")
    )
    # Use startswith because an equality would become a join key, hashing every row three more times.
    conditions = [
        F.col("_tag") == F.hash(PACKED_HASH),
        F.startswith(F.unhex(record_hash(fields)), PACKED_HASH),
    ]
    conditions += [
        tagged[name] == known[name] for name in known.columns if name != PACKED_HASH
    ]
    unmatched = tagged.join(known, conditions, "left_anti").withColumn(
        "hash_key", record_hash(fields)
    )
    return restore_row_ids(unmatched).select(*rows.columns)


def _folder_prefix(version: int) -> str:
    return f"write={numbered(version)}"


def _relative_data_path(file_uri: str) -> str:
    return "write=" + unquote(file_uri).rpartition("/data/write=")[2]


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema, rejecting reserved names and type changes."""
    for reserved in (_VERSION, ROW_PREFIX):
        if reserved in incoming.names:
            raise SchemaConflict(f"Column {reserved} is reserved")
    types = {column.name: column.dataType.simpleString() for column in stored}
    for column in incoming:
        new_type = column.dataType.simpleString()
        if types.get(column.name, new_type) != new_type:
            raise SchemaConflict(
                f"Column {column.name} is stored as {types[column.name]} but arrives as {new_type}"
            )
    return StructType(
        [
            *stored,
            *(column for column in incoming.toNullable() if column.name not in types),
        ]
    )
