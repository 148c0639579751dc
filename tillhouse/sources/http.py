"""Fetch a DataFrame of URLs on the executors."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TIMEOUT_SECONDS = 30

# Takes a URL and returns its HTTP status and body; both are None if there is no response.
Transport = Callable[[str], tuple[int | None, str | None]]

# This is the only retail job module that runs on executors, so pickling it by value avoids installing the package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str) -> tuple[int | None, str | None]:
    """GET an http, https or file URL and return its status and body. The body is None if it is not valid UTF-8."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            status = response.status or 200
            body = response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None
    try:
        return status, body.decode("utf-8-sig")
    except UnicodeDecodeError:
        return status, None


def fetch(
    urls_df: DataFrame,
    transport: Transport = http_get,
    num_tasks: int | None = None,
    requests_per_task: int = 4,
) -> DataFrame:
    """Fetch each row's `url` and add the response as `http_status` and `body` columns.

    At most `num_tasks * requests_per_task` requests run concurrently. Every action on the result repeats the requests.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Response bodies are much larger than their URLs, so fetch in small chunks to limit memory use.
        chunk_size = 8 * requests_per_task
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(offset, chunk_size)
                    statuses, bodies = zip(
                        *pool.map(transport, chunk["url"].to_pylist()), strict=True
                    )
                    chunk = chunk.append_column(
                        "http_status", pa.array(statuses, pa.int32())
                    )
                    yield chunk.append_column("body", pa.array(bodies, pa.string()))

    schema = (
        StructType(list(urls_df.schema))
        .add("http_status", "integer")
        .add("body", "string")
    )
    repartitioned_df = urls_df.repartition(
        num_tasks or urls_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(fetch_batches, schema)
