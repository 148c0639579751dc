"""Ingestion of one load from the four source systems: two JSON endpoints, a document collection and a sales table."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import number_rows
from tillhouse.plans import bronze
from tillhouse.plans.current import SALE_FIELDS
from tillhouse.sale_entry.register import sales_table
from tillhouse.session import materialize
from tillhouse.sources import documents, http, responses
from tillhouse.sources.database import Database
from tillhouse.storage import Lake

# If a load has multiple counts for the same stock position, the last one in this sort order is treated as current.
_STOCK_ORDER = ("last_update_timestamp", "object_id")


@dataclass(frozen=True)
class LiveSources:
    """Connection settings for the source systems.

    `stock` is either an export path or a mapping with `uri`, `database` and `collection`. If `sales_database` is not
    set, sales are read from the lake's sale entry table. New keys in 'customers', 'products' or 'stock' become JSON
    string columns unless `extra_fields` declares their type in advance, e.g. 'loyaltyTier string'. Only declared
    keys are read from a live collection.
    """

    customer_urls: Sequence[str]
    product_urls: Sequence[str]
    stock: str | Mapping[str, str]
    sales_database: Database | None = None
    sales_table: str = "sales"
    extra_fields: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        database = settings.get("sales_database")
        return cls(**{**settings, "sales_database": database and Database(**database)})

    def read(self, lake: Lake) -> dict[str, DataFrame]:
        """Read all sources as a new load for `lake`. Any failed response or invalid document fails the load."""
        load_id = time.time_ns() // 1_000_000
        return {
            "customers": self._endpoint(lake, "customers", self.customer_urls, load_id),
            "products": self._endpoint(lake, "products", self.product_urls, load_id),
            "stock": self._stock(lake, load_id),
            "sales": bronze.with_load_id(self._sales(lake), load_id),
        }

    def _endpoint(
        self, lake: Lake, name: str, urls: Sequence[str], load_id: int
    ) -> DataFrame:
        responses_df = http.fetch(
            lake.spark.createDataFrame(
                list(enumerate(urls)), "url_no bigint, url string"
            )
        )
        schema = self._schema(name, responses.ENDPOINT_SCHEMAS[name])
        df = bronze.with_load_id(
            responses.read_records(responses_df, schema, other_keys=True).strict(),
            load_id,
        )
        return bronze.with_record_position(
            df, F.col("url_no"), F.col("position") + 1
        ).drop("position", *responses_df.columns)

    def _stock(self, lake: Lake, load_id: int) -> DataFrame:
        schema = self._schema("stock", documents.STOCK_SCHEMA)
        if isinstance(self.stock, str):
            lines_df = documents.read_export(lake.spark, self.stock)
            records_df = documents.parse_documents(
                lines_df, schema, other_keys=True
            ).strict()
        else:
            records_df = materialize(
                documents.read_collection(lake.spark, schema=schema, **self.stock)
            )
        numbered_df = number_rows(
            bronze.with_load_id(records_df, load_id), _STOCK_ORDER, "record_no"
        )
        return bronze.with_record_position(numbered_df, F.col("record_no"), F.lit(1))

    def _sales(self, lake: Lake) -> DataFrame:
        if self.sales_database is None:
            return sales_table(lake).read().select(*SALE_FIELDS)
        return materialize(
            self.sales_database.read(lake.spark, self.sales_table, split_by="sale_id")
        )

    def _schema(self, name: str, base_schema: str) -> str:
        return (
            f"{base_schema}, {self.extra_fields[name]}"
            if name in self.extra_fields
            else base_schema
        )
