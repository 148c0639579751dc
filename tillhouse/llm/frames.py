"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    IntermediateTables,
    shuffle_partitions,
    using_settings,
)

_LOW_DISK_CONF = SHUFFLE_CLEANUP_SETTINGS | {
    "spark.sql.parquet.compression.codec": "zstd"
}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[IntermediateTables]:
    """Manage intermediate tables for a multi-step job, retaining shuffle files for only one step at a time."""
    with using_settings(spark, _LOW_DISK_CONF), IntermediateTables(spark) as tables:
        yield tables


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def content_hash(text: Column | str) -> Column:
    """Return a text's 32-byte SHA-256 digest, used as the join key for per-text results regardless of row ids."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add `working_cols` to `df` and give the original columns positional names to avoid name collisions."""
    return df.select("*", *working_cols.values()).toDF(
        *_numbered_names(df), *working_cols
    )


def stashed_column_name(df: DataFrame, name: str) -> str:
    """Return the temporary name that `stash_columns` assigns to a column of `df`."""
    return _numbered_names(df)[
        [column.lower() for column in df.columns].index(name.lower())
    ]


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Restore the stashed columns of `original_df` and append `result_cols`, replacing columns of the same name."""
    name_pairs = zip(_numbered_names(original_df), original_df.columns, strict=True)
    original_cols = [
        F.col(temp_name).alias(name)
        for temp_name, name in name_pairs
        if name.lower() not in result_cols
    ]
    return stashed_df.select(
        *original_cols, *[column.alias(name) for name, column in result_cols.items()]
    )


def choose_num_partitions(
    spark: SparkSession, total_bytes: int | None, partition_bytes: int
) -> int:
    """Return a partition count that targets `partition_bytes` each and is at least the number of shuffle partitions."""
    return max(
        shuffle_partitions(spark), math.ceil((total_bytes or 0) / partition_bytes)
    )


def _numbered_names(df: DataFrame) -> list[str]:
    return [f"input_{i}" for i in range(len(df.columns))]
