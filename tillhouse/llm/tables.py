"""Read the Parquet tables in a corpus directory.

`documents` has `doc_id`, `text` and any other columns; `pages` has `page_id`, `url` and `html`; `benchmark` has
`item_id` and `text`; `labels` has `doc_id` and `toxic` for a subset of the documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used for evaluation, or null for a null ID."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
