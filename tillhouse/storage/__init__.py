"""Storage for the data lake layers: Parquet tables under one root directory."""

from tillhouse.storage.lake import Lake
from tillhouse.storage.table import SchemaConflict, Table

__all__ = ["Lake", "SchemaConflict", "Table"]
