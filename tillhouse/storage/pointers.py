"""Versioned pointer files (manifests) that list a table's data files.

Plain Parquet does not support merges, and overwriting a directory that a job also reads destroys its data. Each write
therefore goes to a new directory and is committed by a small pointer file listing the paths to read:

    <table>/data/write=<version>-<token>/part-*.parquet
    <table>/pointers/<version>.json

A failed write has no pointer, so it is never visible to readers. Nothing is modified or deleted in place.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage.files import Folder, numbered

Progress = Mapping[str, int]


@dataclass(frozen=True)
class Pointer:
    """Metadata for one table version.

    Version 0 means the table does not exist. `paths` are directories or files under `data`.
    """

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: tuple[str, ...] = ()
    paths: tuple[str, ...] = ()
    progress: Progress = field(default_factory=dict)


class PointerStore:
    """Reads and writes the pointer files for one table."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._folder = Folder(spark, f"{table_path}/pointers")
        self._known = 0

    def latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = self._known, 1
        while not self._is_free(version + step):
            version, step = version + step, 2 * step
        version += bisect_left(
            range(version + 1, version + step), True, key=self._is_free
        )
        self._known = version
        return version

    def read(self, version: int) -> Pointer:
        metadata = json.loads(self._folder.read_text(f"{numbered(version)}.json"))
        schema = StructType.fromJson(metadata["schema"])
        return Pointer(
            version,
            schema,
            tuple(metadata["partition_by"]),
            tuple(metadata["paths"]),
            metadata["progress"],
        )

    def publish(self, pointer: Pointer) -> None:
        """Commit a version, failing if another writer has already committed the same version number."""
        metadata = vars(pointer) | {"schema": pointer.schema.jsonValue()}
        self._folder.create_text(
            f"{numbered(pointer.version)}.json", json.dumps(metadata)
        )

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(f"{numbered(version)}.json")
