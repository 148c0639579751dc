"""Point-in-time snapshots of unsold products after each load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.history.versions import get_latest_per_load
from tillhouse.session import materialize


class UnsoldHistory:
    """Look up unsold products as of any load, scanning sales only once to find each product's first sale."""

    def __init__(self, product_feed: DataFrame, sale_records: DataFrame):
        first_sales = sale_records.groupBy("product_id").agg(
            F.min("load_id").alias("sold_load_id")
        )
        snapshots = get_latest_per_load(
            product_feed.select("product_id", "load_id", "record_no", "sku"),
            "product_id",
        )
        self._unsold_states = materialize(
            snapshots.join(first_sales, "product_id", "left").filter(
                self._unsold_at(F.col("load_id"))
            )
        )

    def after(self, load_id: int) -> DataFrame:
        """Return products listed but unsold as of `load_id`, with their SKU at that point and their first load."""
        unsold = self._unsold_states.filter(
            (F.col("load_id") <= load_id) & self._unsold_at(F.lit(load_id))
        )
        return unsold.groupBy("product_id").agg(
            F.max_by("sku", "record_no").alias("sku"),
            F.min("load_id").alias("listed_load_id"),
        )

    @staticmethod
    def _unsold_at(load_id: Column) -> Column:
        return F.coalesce(F.col("sold_load_id") > load_id, F.lit(True))
