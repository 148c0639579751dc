"""Type casting for sales: bigint for the IDs and quantity, double for the price.

A sales table that was created empty has only string columns, and one that passed through a dataframe library may
store its IDs as floats. A plain cast would truncate '2.5' or fail the job on the first invalid value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tillhouse.functions import numbers
from tillhouse.sources.screening import ValidationResult

TYPES = {
    "sale_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
    "price": "double",
}

_PARSERS = {"bigint": numbers.parse_whole, "double": numbers.parse_decimal}
_ERROR_CLASSIFIERS = {"bigint": numbers.whole_fault, "double": numbers.decimal_fault}


def untyped_columns(sales: DataFrame) -> list[str]:
    """Return the columns of `sales` that still need casting to their numeric target type."""
    return [name for name, dtype in sales.dtypes if TYPES.get(name, dtype) != dtype]


def cast_sales(sales: DataFrame) -> ValidationResult:
    """Split sales into successfully cast rows and rejected rows, which keep their raw values and gain a `reason`."""
    errors = [
        F.concat(F.lit(f"{name}: "), _cast_error_reason(sales, name))
        for name in untyped_columns(sales)
    ]
    validated_df = sales.withColumn("reason", F.concat_ws(", ", *errors))
    typed_cols = {
        name: _PARSERS[TYPES[name]](_as_text(sales, name))
        for name in untyped_columns(sales)
    }
    return ValidationResult(
        passed=validated_df.filter(F.col("reason") == "")
        .drop("reason")
        .withColumns(typed_cols),
        rejected=validated_df.filter(F.col("reason") != ""),
    )


def cast_errors(sales: DataFrame, row_key: str) -> DataFrame:
    """Return one row per value that cannot be cast, so all errors can be fixed at the source in one pass."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("raw_value"),
            _cast_error_reason(sales, name).alias("reason"),
        )
        for name in TYPES
        if name in sales.columns
    ]
    return sales.select(row_key, F.inline(F.array(*checks))).filter(
        F.col("reason").isNotNull()
    )


def _cast_error_reason(sales: DataFrame, name: str) -> Column:
    return _ERROR_CLASSIFIERS[TYPES[name]](_as_text(sales, name))


def _as_text(sales: DataFrame, name: str) -> Column:
    value = F.col(name)
    if isinstance(sales.schema[name].dataType, FractionalType):
        # Cast via decimal: large floats are formatted in scientific notation, which is not a valid integer string.
        integral = value.try_cast("decimal(38,0)")
        return F.when(integral == value, integral.cast("string")).otherwise(
            value.cast("string")
        )
    return value.cast("string")
