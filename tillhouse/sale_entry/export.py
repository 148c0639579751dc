"""CSV export of all sales.

Each export is written to a numbered subfolder. Once complete, it is published with a pointer file `<number>.current`
that supersedes the previous export, so neither an in-progress download nor a failed export exposes partial data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.running import number_file_rows
from tillhouse.plans.current import SALE_FIELDS
from tillhouse.session import shuffle_partitions
from tillhouse.storage.files import Folder, is_numbered, numbered

SCHEMA = "sale_id bigint, customer_id bigint, product_id bigint, quantity bigint, price double, sale_date string"

# RFC 4180 quoting, so that values round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SORT_COLUMNS = (
    "sale_date",
    "sale_id",
    "customer_id",
    "product_id",
    "quantity",
    "price",
)

# Spark pads part file numbers to five digits; longer numbers would break lexicographic ordering.
_MAX_FILES = 100_000

_POINTER = ".current"


def export_sales(sales: DataFrame, folder: str) -> str:
    """Write the sales sorted newest first, both within and across files, and return the output folder."""
    spark = sales.sparkSession
    sort_order = [F.desc_nulls_first(name) for name in _SORT_COLUMNS]
    export_root = Folder(spark, folder)
    name = numbered(
        max(export_root.last_number(), export_root.last_number(_POINTER)) + 1
    )
    file_limit = [_MAX_FILES] if shuffle_partitions(spark) > _MAX_FILES else []
    sorted_sales = (
        sales.select(*SALE_FIELDS)
        .repartitionByRange(*file_limit, *sort_order)
        .sortWithinPartitions(*sort_order)
    )
    sorted_sales.write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}", emptyValue="")
    export_root.create_text(name + _POINTER, name)
    return f"{folder}/{name}"


def current_export(spark: SparkSession, folder: str) -> str:
    """Return the folder of the latest complete export."""
    version = Folder(spark, folder).last_number(_POINTER)
    if not version:
        raise FileNotFoundError(f"There is no complete export in {folder}")
    return f"{folder}/{numbered(version)}"


def superseded_exports(spark: SparkSession, folder: str) -> list[str]:
    """List the folders and pointer files of all exports older than the current one, for a retention job to delete."""
    current_path = current_export(spark, folder)
    paths = [
        f"{folder}/{name}"
        for name in Folder(spark, folder).names()
        if is_numbered(name.removesuffix(_POINTER))
    ]
    return [path for path in paths if path < current_path]


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export, adding each row's `row_position` within it."""
    df = spark.read.csv(
        current_export(spark, folder),
        schema=SCHEMA,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return number_file_rows(df, "row_position").select("row_position", *SALE_FIELDS)
