"""Input views for reports, audits and models: deduplicated sales and current dimensions from an extract or a lake."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import current, dimensions, marts, run_log
from tillhouse.plans.silver import CLEANING_RULES, Rules
from tillhouse.sources.extract import SOURCE_TABLES, Extract
from tillhouse.storage import Lake


class RetailData(Extract):
    """Views over an extract that return the same current rows a refresh would produce in silver and the marts."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: Rules = CLEANING_RULES
    ):
        super().__init__(spark, data_dir)
        self._rules = rules

    def cleaned(self, source: str) -> DataFrame:
        """Return all source records for 'customers', 'products' or 'stock' with the cleaning rules applied."""
        return self._rules[source](self.read(SOURCE_TABLES[source]))

    @cached_property
    def sale_records(self) -> DataFrame:
        """Raw sales, including duplicates. Sufficient for jobs whose results are unaffected by duplicates."""
        return self.read("sale_records")

    @cached_property
    def sales(self) -> DataFrame:
        return current.sales(self.sale_records)

    @cached_property
    def customers(self) -> DataFrame:
        return self._rules["customers"](current.customers(self.read("customer_feed")))

    @cached_property
    def products(self) -> DataFrame:
        return self._rules["products"](current.products(self.read("product_feed")))

    @cached_property
    def stock(self) -> DataFrame:
        return self._rules["stock"](current.stock(self.read("stock_feed")))

    @cached_property
    def sales_mart(self) -> DataFrame:
        return marts.sales_mart(self.sales, self.customers, self.products)

    @cached_property
    def log(self) -> DataFrame:
        return self.read("run_log")


class StoredRetailData(RetailData):
    """The same views backed by a refreshed lake, which avoids repeating the deduplication shuffle and the joins."""

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, lake.root)
        self._lake = lake

    def read(self, name: str) -> DataFrame:
        raise ValueError(
            f"This job needs {name} as it was delivered, which an extract has but a lake does not"
        )

    @cached_property
    def sale_records(self) -> DataFrame:
        return self.sales.withColumnRenamed("first_load_id", "load_id")

    @cached_property
    def sales(self) -> DataFrame:
        return (
            self._lake.silver("sales")
            .read()
            .select(*current.SALE_FIELDS, "first_load_id")
        )

    @cached_property
    def customers(self) -> DataFrame:
        return dimensions.read(self._lake, "customers")

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.read(self._lake, "products")

    @cached_property
    def stock(self) -> DataFrame:
        return dimensions.read(self._lake, "stock")

    @cached_property
    def sales_mart(self) -> DataFrame:
        return self._lake.gold("sales").read()

    @cached_property
    def log(self) -> DataFrame:
        return run_log.table(self._lake).read()


def retail_data(
    spark: SparkSession, data_dir: str, rules: Rules = CLEANING_RULES
) -> RetailData:
    """Return views over `data_dir`, which is either an extract to clean with `rules` or a refreshed lake's root."""
    lake = Lake(spark, data_dir)
    return (
        StoredRetailData(lake)
        if lake.gold("sales").exists()
        else RetailData(spark, data_dir, rules)
    )
