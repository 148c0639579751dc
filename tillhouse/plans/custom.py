"""User-defined tables, built from a DataFrame transformation or a SQL query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.keyed import last_per_key
from tillhouse.plans import bronze
from tillhouse.storage import Lake, Table
from tillhouse.storage.lake import LAYERS

WRITE_MODES = ("append", "merge", "replace")


@dataclass(frozen=True)
class CustomTable:
    """A mart maintained by applying the `rule` transformation to each batch.

    'append' adds the transformed rows, 'replace' overwrites the table with them, and 'merge' upserts them by
    `key`. If a batch contains duplicate keys, the row with the highest `order` is merged.
    """

    name: str
    rule: Callable[[DataFrame], DataFrame]
    write_mode: str
    key: Sequence[str] = ()
    order: str = "record_no"

    def __post_init__(self) -> None:
        if self.write_mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {self.write_mode!r}; use one of {WRITE_MODES}"
            )
        if self.write_mode == "merge" and not self.key:
            raise ValueError(f"Table {self.name} needs a key to merge on")

    def table(self, lake: Lake) -> Table:
        return lake.gold(self.name)

    def load(self, lake: Lake, batch: DataFrame) -> int:
        """Apply `rule` to one batch, write the result and return the number of rows written."""
        table = self.table(lake)
        transformed = batch.transform(self.rule)
        if self.write_mode == "merge":
            return table.upsert(
                last_per_key(transformed, self.key, self.order), self.key
            )
        return (
            table.append(transformed)
            if self.write_mode == "append"
            else table.replace(transformed)
        )


def query_layers(lake: Lake, sql: str) -> DataFrame:
    """Run a SQL query that references stored tables as `<layer>_<name>`, such as `silver_sales`.

    Bronze and silver tables include their lineage columns. The SQL runs as a subquery, so Spark rejects any
    statement that could modify data or settings.
    """

    def read_table(layer: str, name: str) -> DataFrame:
        df = lake.table(layer, name).read()
        has_lineage = layer != "gold" and bronze.sightings(lake, name).exists()
        return bronze.with_lineage(lake, name, df) if has_lineage else df

    tables = {
        f"{layer}_{name}": (layer, name)
        for layer in LAYERS
        for name in lake.tables(layer)
    }
    referenced = {
        name: read_table(*table)
        for name, table in tables.items()
        if name.lower() in sql.lower()
    }
    ctes = (
        "WITH "
        + ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced)
        if referenced
        else ""
    )
    body = sql.strip().removesuffix(";")
    if referenced:
        body = body.replace("{", "{{").replace("}", "}}")
    return lake.spark.sql(f"{ctes} SELECT * FROM (\n{body}\n)", **referenced)


def store_sql_mart(lake: Lake, name: str, sql: str) -> Table:
    """Replace the mart `name` with the result of `query_layers`."""
    mart = lake.gold(name)
    mart.replace(query_layers(lake, sql))
    return mart
