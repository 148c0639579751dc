"""Table layout under a data lake's root directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from tillhouse.session import scratch_folder
from tillhouse.storage.files import Folder
from tillhouse.storage.table import Table

LAYERS = ("bronze", "silver", "gold")
AREAS = (*LAYERS, "shop", "rejected", "state", "log")

# Customer updates look up sales in these tables, so sort files by customer to enable Parquet data skipping.
_FILE_SORT_COLUMNS = {
    ("silver", "sales"): ("customer_id",),
    ("gold", "sales"): ("customer_id",),
}


@dataclass(frozen=True)
class Lake:
    """A data lake with tables at `<root>/<area>/<name>`, on storage shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the session's shared directory."""
        return cls(spark, scratch_folder(spark, "lake"))

    def table(self, area: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        if area not in AREAS or not name.isidentifier():
            raise ValueError(
                f"{area}.{name} is no table name; it must be an identifier in one of {AREAS}"
            )
        return Table(
            self.spark,
            f"{self.root}/{area}/{name}",
            partition_by,
            _FILE_SORT_COLUMNS.get((area, name), ()),
        )

    def tables(self, area: str) -> dict[str, Table]:
        """Return the existing tables in an area, keyed by name."""
        candidates = {
            name: self.table(area, name)
            for name in Folder(self.spark, f"{self.root}/{area}").names()
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def bronze(self, name: str) -> Table:
        """Return a table of raw records, deduplicated by content hash."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return a table of cleaned, typed records."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return a reporting data mart."""
        return self.table("gold", name)

    def shop(self, name: str) -> Table:
        """Return a table written by sale entry."""
        return self.table("shop", name)

    def rejected(self, name: str) -> Table:
        """Return a table of quarantined records and their rejection reasons."""
        return self.table("rejected", name)

    def state(self, name: str) -> Table:
        """Return a table that persists an incremental job's state between runs."""
        return self.table("state", name)

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}"
