"""Mart transformations over deduplicated sales and the cleaned, current customer, product and stock records.

No join hints are used: Spark broadcasts a side it measures as small, and otherwise splits partitions skewed by
popular products. Marts that only need totals pre-aggregate sales to one row per product before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import pack_lineage, unpack_lineage
from tillhouse.functions.money import line_amount
from tillhouse.operators.keyed import last_per_key, aggregate_by_key, with_own_shuffle
from tillhouse.plans.current import SALE_FIELDS

CUSTOMER_COLUMNS = ("customer_id", "customer", "gender", "region")
PRODUCT_COLUMNS = (
    "sku",
    "product_id",
    "product",
    "category",
    "sub_category",
    "brand",
    "model_year",
)
STOCK_PRODUCT_COLUMNS = ("product_id", "product", "category", "brand", "model_year")

_SALE_LINEAGE = {
    "first_load_id": "load_id",
    "hash_key": "hash_key",
    "row_id": "row_id",
    "change_kind": "change_kind",
}


def sales_mart(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join sales to customers and products, adding the monetary `amount` and keeping any lineage columns."""
    lineage_cols = [
        F.col(name).alias(alias)
        for name, alias in _SALE_LINEAGE.items()
        if name in sales.columns
    ]
    sale_cols = [name for name in SALE_FIELDS if name in sales.columns]
    return (
        pack_lineage(sales, sale_cols)
        .join(customers.select(*CUSTOMER_COLUMNS), "customer_id")
        .join(products.select(*PRODUCT_COLUMNS), "product_id")
        .transform(unpack_lineage, sale_cols)
        .transform(with_own_shuffle, ["customer_id", "product_id"])
        .withColumn("amount", line_amount())
        .select(
            "sale_id",
            *CUSTOMER_COLUMNS,
            *PRODUCT_COLUMNS,
            "quantity",
            "price",
            "amount",
            "sale_date",
            *lineage_cols
        )
    )


def total_stock_by_sku(stock: DataFrame) -> DataFrame:
    """Sum `current_stock` per SKU across all warehouses."""
    return stock.groupBy("sku").agg(F.sum("current_stock").alias("current_stock"))


def units_sold(sales: DataFrame) -> DataFrame:
    """Sum `quantity` per sold product. The result is valid as `sales` in `stock_available` and `unsold_products`."""
    valid_df = sales.filter(F.col("product_id").isNotNull())
    return aggregate_by_key(
        valid_df, ["product_id"], F.sum("quantity").alias("quantity")
    )


def stock_available(
    sales: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return stock across all warehouses minus total units sold (`amount`) for each SKU with both sales and stock.

    If several sold products share a SKU, the product attributes come from the lowest product ID.
    """
    product_attrs = [
        F.min_by(name, "product_id").alias(name) for name in STOCK_PRODUCT_COLUMNS
    ]
    sold_df = units_sold(sales).join(products, "product_id")
    per_sku_df = sold_df.groupBy("sku").agg(
        *product_attrs, F.sum("quantity").alias("amount")
    )
    return with_available(per_sku_df.join(total_stock_by_sku(stock), "sku"))


def unsold_products(sales: DataFrame, product_records: DataFrame) -> DataFrame:
    """Return all versions of products with no matching sale. Records with a null product ID always count as unsold."""
    lineage_cols = [
        name for name in ("hash_key", "row_id") if name in product_records.columns
    ]
    unsold_df = product_records.join(
        aggregate_by_key(sales, ["product_id"]), "product_id", "left_anti"
    )
    return unsold_df.select("record_no", "sku", *STOCK_PRODUCT_COLUMNS, *lineage_cols)


def stock_by_sale(sales: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Subtract each sale independently from each warehouse's stock of its SKU.

    The result is not cumulative: a stock of 100 with sales of 3 and 5 gives 97 and 95.
    """
    stock_df = products.select("sku", *STOCK_PRODUCT_COLUMNS).join(stock, "sku")
    joined_df = sales.select(
        "sale_id", "product_id", F.col("quantity").alias("amount")
    ).join(stock_df, "product_id")
    return with_available(
        joined_df.select(
            "sale_id",
            "warehouse_location",
            "sku",
            *STOCK_PRODUCT_COLUMNS,
            "amount",
            "current_stock"
        )
    )


def stock_after_last_sale(
    sales: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return each SKU's latest stock count from any warehouse minus only its last sale (highest sale ID)."""
    last_sale = F.max(F.struct("sale_id", "product_id", "quantity")).alias("sale")
    per_product_df = (
        sales.groupBy("product_id").agg(last_sale).join(products, "product_id")
    )
    per_sku_df = last_per_key(
        per_product_df.select("sku", *STOCK_PRODUCT_COLUMNS, "sale"),
        ["sku"],
        order="sale",
    )
    latest_stock_df = last_per_key(
        stock.select("sku", "current_stock", "record_no"), ["sku"]
    )
    joined_df = with_available(
        per_sku_df.join(latest_stock_df, "sku").withColumn(
            "amount", F.col("sale.quantity")
        )
    )
    return joined_df.select(
        "sku",
        *STOCK_PRODUCT_COLUMNS,
        "amount",
        "current_stock",
        "available",
        "sale.sale_id"
    )


def with_available(df: DataFrame) -> DataFrame:
    """Add `available` as `current_stock` minus `amount`. It is negative when units sold exceed stock."""
    return df.withColumn("available", F.col("current_stock") - F.col("amount"))
