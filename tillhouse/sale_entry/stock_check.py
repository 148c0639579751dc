"""Advisory stock check before sale registration, which records sales regardless of available stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import running
from tillhouse.operators.keyed import with_own_shuffle
from tillhouse.plans import marts


def stock_after_requests(
    accepted_requests: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    stock: DataFrame,
) -> DataFrame:
    """Return each accepted request with its SKU's remaining stock after fulfilling it and all earlier requests.

    Remaining stock is known only when `stock_state` is 'counted'. The other states are 'unknown_sku' (the product
    source has no SKU for the product), 'unstocked' (no warehouse lists the SKU) and 'unknown_count' (no warehouse
    reports a count).
    """
    skus = products.select("product_id", "sku")
    sold_by_sku = (
        marts.units_sold(sales)
        .join(skus, "product_id")
        .groupBy("sku")
        .agg(F.sum("quantity").alias("sold"))
    )
    available = (F.col("current_stock") - F.zeroifnull("sold")).alias("available")
    opening_stock = (
        marts.total_stock_by_sku(stock)
        .join(sold_by_sku, "sku", "left")
        .select("sku", available, F.lit(True).alias("listed"))
    )
    product_stock = skus.join(with_own_shuffle(opening_stock, ["sku"]), "sku", "left")

    order_cols = ["requested_at", "request_id"]
    requests = accepted_requests.select(*order_cols, "product_id", "quantity").join(
        product_stock, "product_id", "left"
    )
    requests = running.with_running(
        requests, order_cols, by=["sku"], wanted=running.total(F.col("quantity"))
    )
    remaining_stock = F.col("available") - F.col("wanted")
    stock_state = (
        F.when(F.col("sku").isNull(), "unknown_sku")
        .when(F.col("listed").isNull(), "unstocked")
        .when(remaining_stock.isNull(), "unknown_count")
        .otherwise("counted")
    )
    result_df = requests.withColumns(
        {
            "left_after": remaining_stock,
            "oversells": remaining_stock < 0,
            "stock_state": stock_state,
        }
    )
    return result_df.select(
        "request_id", "sku", "quantity", "left_after", "oversells", "stock_state"
    )
