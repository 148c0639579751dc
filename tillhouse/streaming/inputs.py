"""Streaming sources that read from landing folders or replay an extract."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import scratch_folder
from tillhouse.sources.extract import SCHEMAS, Extract

# Split a replayed micro-batch into several files only if each still gets about this many rows.
_ROWS_PER_FILE = 25_000


def read_landing_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the declared schema of the extract table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replayed(data: Extract, name: str, batches: int = 3) -> DataFrame:
    """Replay an extract table as a stream of about `batches` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first rewritten as smaller files, because a
    file cannot be split across micro-batches.
    """
    spark = data.spark
    rows = data.read(name)
    folder = data.path(name)
    file_count = len(rows.inputFiles())
    if file_count < batches:
        rows_per_batch = math.ceil(rows.count() / batches)
        files_per_batch = min(
            rows_per_batch // _ROWS_PER_FILE + 1, spark.sparkContext.defaultParallelism
        )
        folder = scratch_folder(spark, name)
        rows.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(folder)
        file_count = len(spark.read.schema(rows.schema).parquet(folder).inputFiles())
    return read_landing_stream(spark, folder, name, math.ceil(file_count / batches))
