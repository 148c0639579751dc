"""Helpers for starting `foreachBatch` streaming queries."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.storage import Lake

INTERVAL = "3 minutes"

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

TriggerInterval = str | None


def start(
    lake: Lake,
    name: str,
    stream: DataFrame,
    handle: Callable[[DataFrame], object],
    interval: TriggerInterval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handle`. Reusing `name` resumes from its checkpoint."""
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, _: handle(batch))
        .outputMode(output_mode)
        .option("checkpointLocation", lake.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def start_combined_stream(
    lake: Lake,
    name: str,
    streams: Mapping[str, DataFrame],
    handle: Callable[[dict[str, DataFrame]], object],
    interval: TriggerInterval,
) -> StreamingQuery:
    """Union streams into one query, so new data on any of them triggers a batch and each table has a single writer."""
    tagged = [
        stream.select(F.struct("*").alias(source)) for source, stream in streams.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )

    def process_batch(batch: DataFrame) -> None:
        # Filters are not pushed down to a batch's files, so without caching each source would scan all of them.
        batch.persist()
        try:
            handle(
                {
                    source: batch.filter(F.col(source).isNotNull()).select(
                        f"{source}.*"
                    )
                    for source in streams
                }
            )
        finally:
            batch.unpersist()

    return start(lake, name, combined, process_batch, interval)
