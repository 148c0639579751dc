"""Expressions for monetary amounts. Prices are doubles, as in the source data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount() -> Column:
    """Return a sale's quantity times its price, unrounded."""
    return F.col("quantity") * F.col("price")


def line_cents() -> Column:
    """Return a sale's quantity times its price in integer cents, so totals do not depend on summation order."""
    return F.col("quantity") * F.floor(F.col("price") * 100 + 0.5)


def format_money(price: Column, quantity: Column) -> Column:
    """Format `price` times `quantity` with two decimal places, rounding half away from zero.

    The price is read from its decimal string representation, so 2.675 gives '2.68'. Its digits are multiplied as an
    integer and then rescaled, which keeps the product exact until the final rounding to cents.
    """
    price_str = price.cast("string")
    unscaled_price = F.regexp_replace(price_str, r"\.|E.*", "").try_cast(
        "decimal(18,0)"
    )
    exponent = F.coalesce(
        F.regexp_extract(price_str, r"E(.*)", 1).try_cast("int"), F.lit(0)
    )
    shift = exponent - F.length(F.regexp_extract(price_str, r"\.([0-9]*)", 1))
    unscaled_amount = (unscaled_price * quantity.cast("decimal(19,0)")).cast("string")
    integer_amount = F.concat(
        unscaled_amount, F.repeat(F.lit("0"), shift), F.lit(".00")
    )
    rounded_amount = (
        F.concat(unscaled_amount, F.lit("E"), shift.cast("string"))
        .cast("decimal(38,2)")
        .cast("string")
    )
    return F.when(shift >= 0, integer_amount).otherwise(rounded_amount)
