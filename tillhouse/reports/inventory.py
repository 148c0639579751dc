"""Inventory reports: valuation, movements, reconciliation, days of cover and sale margins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.times import (
    SHOP_TIMEZONE,
    parse_local_time,
    parse_utc_time,
    to_local_time,
)
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.keyed import last_per_key, aggregate_by_key
from tillhouse.plans import marts
from tillhouse.plans.current import SALE_FIELDS, with_sale_dates, latest_day
from tillhouse.session import materialize


def sale_margins(
    sales: DataFrame,
    products: DataFrame,
    stock_records: DataFrame,
    timezone: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Compute each sale's gross margin using its SKU's latest unit cost from any warehouse as of the sale time."""
    costs = stock_records.select(
        "sku",
        to_local_time(parse_utc_time(F.col("last_update_timestamp")), timezone).alias(
            "sold_at"
        ),
        F.col("unit_cost_price").alias("unit_cost"),
        "record_no",
    )
    cost_history = last_per_key(costs.dropna(), ["sku", "sold_at"])
    with_sku = with_sale_dates(sales).join(
        products.select("product_id", "sku"), "product_id", "left"
    )
    with_cost = as_of_join(
        with_sku.select(*SALE_FIELDS, "sku", "sold_at"),
        cost_history,
        "sku",
        "sold_at",
        "unit_cost",
    )
    return with_cost.drop("sold_at").withColumn(
        "margin", F.col("quantity") * (F.col("price") - F.col("unit_cost"))
    )


def warehouse_value(
    sales: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return each warehouse's stock, its value at cost, and the value held in SKUs whose products have never sold."""
    sold_products = aggregate_by_key(sales, ["product_id"]).withColumn(
        "sold", F.lit(True)
    )
    skus = aggregate_by_key(
        products.join(sold_products, "product_id", "left"),
        ["sku"],
        (F.count("sold") == 0).alias("unsold"),
    )
    value = F.col("current_stock") * F.col("unit_cost_price")
    return (
        stock.join(skus, "sku", "left")
        .groupBy("warehouse_location")
        .agg(
            F.count("*").alias("skus"),
            sum_or_zero("current_stock").alias("units"),
            sum_or_zero(value).alias("stock_value"),
            sum_or_zero(F.when(F.col("unsold"), value)).alias("unsold_value"),
            F.count_if(value.isNull()).alias("unvalued_skus"),
        )
    )


def stock_cover(
    sales: DataFrame, products: DataFrame, stock: DataFrame, days: int = 28
) -> DataFrame:
    """Return each SKU's days of cover at the last `days`' sales rate, and the units to reorder for the next `days`."""
    quantity = F.col("quantity")
    sale_day = parse_local_time(F.col("sale_date")).cast("date")
    recent_quantity = F.when(
        (F.datediff(latest_day(sales), sale_day) < days) & (quantity > 0), quantity
    )
    per_product = materialize(
        sales.groupBy("product_id").agg(
            F.sum(quantity).alias("quantity"), F.sum(recent_quantity).alias("units")
        )
    )
    per_sku = (
        per_product.join(products, "product_id")
        .groupBy("sku")
        .agg(F.sum("units").alias("units"))
    )
    available = F.col("available")
    units = F.zeroifnull("units")
    return (
        marts.stock_available(per_product, products, stock)
        .filter(available.isNotNull())
        .join(per_sku, "sku", "left")
        .select(
            "sku",
            available,
            units.alias("recent_units"),
            F.when(available <= 0, 0.0)
            .otherwise(F.try_divide(available * float(days), units))
            .alias("days_of_cover"),
            F.greatest(units - available, F.lit(0)).alias("reorder_units"),
        )
    )


def movements(stock_records: DataFrame) -> DataFrame:
    """Return units in, units out and stock-outs per warehouse and load, relative to each SKU's previous count."""
    level = F.col("current_stock")
    previous_level = F.col("level_before")
    return (
        _stock_levels(stock_records)
        .groupBy("warehouse_location", "load_id")
        .agg(
            F.count("*").alias("positions"),
            F.sum(F.greatest(level - previous_level, F.lit(0))).alias("units_in"),
            F.sum(F.greatest(previous_level - level, F.lit(0))).alias("units_out"),
            F.count_if((previous_level > 0) & (level <= 0)).alias("ran_out"),
        )
    )


def reconcile_stock(
    sales: DataFrame, products: DataFrame, stock_records: DataFrame
) -> DataFrame:
    """Reconcile each SKU's stock change at every recount against the units sold since the previous count.

    Positive `unexplained_units` are deliveries; negative ones are shrinkage. A SKU's stock is the sum of each
    warehouse's latest count, so a warehouse missing from a load carries its level forward and transfers cancel out.
    """
    change = F.col("current_stock") - F.zeroifnull("level_before")
    stock_changes = _stock_levels(stock_records).select(
        "sku", "load_id", F.lit(True).alias("counted"), change.alias("change")
    )
    units_sold = sales.groupBy("product_id", "first_load_id").agg(
        F.sum("quantity").alias("sold")
    )
    units_sold = units_sold.join(products, "product_id").select(
        "sku", F.col("first_load_id").alias("load_id"), "sold"
    )
    window = Window.partitionBy("sku").orderBy("load_id")
    return (
        stock_changes.unionByName(units_sold, allowMissingColumns=True)
        .groupBy("sku", "load_id")
        .agg(
            F.bool_or("counted").alias("counted"),
            F.sum("change").alias("stock_change"),
            F.sum("sold").alias("sold"),
        )
        .withColumn("sold", F.zeroifnull(F.sum("sold").over(window)))
        .filter("counted")
        .select(
            "sku",
            "load_id",
            "stock_change",
            (F.col("sold") - F.lag("sold").over(window)).alias("units_sold"),
        )
        .filter(F.col("units_sold").isNotNull())
        .withColumn("unexplained_units", F.col("stock_change") + F.col("units_sold"))
    )


def _stock_levels(stock_records: DataFrame) -> DataFrame:
    """Return the latest stock count per SKU, warehouse and load, with the previous count as `level_before`."""
    position_key = ["sku", "warehouse_location"]
    levels = last_per_key(
        stock_records.dropna(subset=["sku", "current_stock"]),
        [*position_key, "load_id"],
    )
    window = Window.partitionBy(*position_key).orderBy("load_id")
    return levels.withColumn("level_before", F.lag("current_stock").over(window))
