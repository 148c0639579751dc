"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima. A boundary depends
only on the surrounding bytes, so an insertion or deletion affects only the adjacent chunks. Chunks are then
deduplicated by digest across the whole corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, spans
from tillhouse.llm.frames import choose_num_partitions, restore_columns, working_tables
from tillhouse.llm.packets import PACKET_SCHEMA, pack, make_records, unpack
from tillhouse.session import materialize_parquet

# Each step shifts the hash by one bit and adds the byte's random value, so the window size equals the hash's bit width.
GEAR_WINDOW_BYTES = 16
GEAR_TABLE = arrays.mix64(np.arange(1, 257)).astype(np.uint16)

_CHUNK_DTYPE = np.dtype(
    [
        ("digest", "u8"),
        ("doc_id", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("is_repeat", "?"),
    ]
)
_INSIDE_WORD, _NO_CUT = 1 << 16, 1 << 17
_SLICE_BYTES = 4 << 20
_BUCKET_TEXT_BYTES = 16 << 20


def remove_repeated_chunks(
    documents: DataFrame,
    min_run_bytes: int = 128,
    radius: int = 16,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages that occur in a document with a smaller id, adding `kept_text` and the `removed` byte spans.

    A chunk is a duplicate if such a document contains the same chunk. Runs of duplicates are removed only if they span
    at least `min_run_bytes`, which preserves common phrases. Chunks are longer than `radius` and average about twice
    that. They end on word boundaries where possible and never split a character. About one chunk remains at each end
    of a passage. Text with a period of at most `radius` bytes, such as a repeated word, is split every few periods.

    Null text is treated as empty. Chunks are not deduplicated within a document or between documents with the same
    id. Documents with a null id are left intact and excluded from comparison.
    """
    spark = documents.sparkSession
    texts = spans.select_keyed_texts(documents, key, text)
    buckets = choose_num_partitions(
        spark, texts.agg(F.sum(F.octet_length("text"))).first()[0], _BUCKET_TEXT_BYTES
    )
    packets = texts.mapInArrow(
        partial(_partition_chunks, radius, buckets), PACKET_SCHEMA
    )
    duplicates = packets.groupBy("target").applyInArrow(
        _find_duplicate_chunks, "doc_id long, text_hash long, start int, end int"
    )
    long_runs = F.filter(
        "removed", lambda run: run["end"] - run["start"] >= min_run_bytes
    )
    with working_tables(spark):
        removals = materialize_parquet(
            spans.merge_spans_per_text(duplicates)
            .withColumn("removed", long_runs)
            .filter(F.size("removed") > 0)
        )
    deduplicated_df = spans.apply_removals(documents, removals, key, text)
    return restore_columns(
        deduplicated_df,
        documents,
        kept_text=F.col("kept").cast("string"),
        removed=F.col("removed"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash after each byte, doubling the window over four passes to avoid a per-byte loop."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the chunk start offsets in a buffer of concatenated texts, followed by the final end offset."""
    padded_costs = np.full(len(data) + 2 * radius + 1, _NO_CUT, np.uint32)
    costs = padded_costs[radius : radius + len(data)]
    costs[1:] = gear_hashes(data)[:-1] + (data[:-1] > ord(" ")) * np.uint32(
        _INSIDE_WORD
    )
    costs[data & 0xC0 == 0x80] = _NO_CUT
    # Neither the hash window nor the local-minimum window may cross a text boundary.
    costs[
        arrays.concat_ranges(
            text_offsets[:-1],
            np.minimum(np.diff(text_offsets), max(GEAR_WINDOW_BYTES, radius)),
        )
    ] = _NO_CUT
    window_min = arrays.sliding_min(padded_costs, radius)
    is_local_min = (
        (costs <= window_min[: len(data)])
        & (costs <= window_min[radius + 1 : -1])
        & (costs < _NO_CUT)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_thin_tied_minima(np.flatnonzero(is_local_min), radius)] = is_boundary[
        text_offsets
    ] = True
    return np.flatnonzero(is_boundary)


def _thin_tied_minima(minima: np.ndarray, radius: int) -> np.ndarray:
    """Downsample minima within `radius` of each other. These only occur as ties, once per period of repeating text."""
    gaps = np.diff(minima, prepend=-radius - 1)
    indices = np.arange(len(minima))
    periods = (
        indices
        + 1
        - arrays.reduce_per_run(np.minimum, indices, arrays.run_starts(gaps))
    )
    return minima[periods % (radius // gaps + 1) == 0]


def _partition_chunks(
    radius: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition chunks by digest, but route known duplicates by document id to avoid skew.

    Even a passage shared by a third of the documents reaches its digest's bucket only once per input slice.
    """
    for batch in batches:
        for rows in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
            chunks = _mark_duplicates(_build_chunk_records(batch[rows], radius))
            yield pack(
                chunks,
                np.where(
                    chunks["is_repeat"],
                    arrays.mix64(chunks["doc_id"]),
                    chunks["digest"],
                )
                % buckets,
            )


def _build_chunk_records(texts: pa.RecordBatch, radius: int) -> np.ndarray:
    """Build chunk records, collapsing consecutive identical chunks so that periodic text does not skew a bucket."""
    text_keys = np.column_stack(
        [texts["doc_id"].to_numpy(), texts["text_hash"].to_numpy()]
    )
    text_keys, distinct_rows = np.unique(text_keys, axis=0, return_index=True)
    data, text_offsets = arrays.to_byte_buffer(texts["text"].take(distinct_rows))
    offsets = chunk_offsets(data, text_offsets, radius)
    text_indices = np.searchsorted(text_offsets, offsets[:-1], "right") - 1
    digests = arrays.hash_strings(arrays.from_byte_buffer(data, offsets))
    is_run_start = arrays.changes(text_indices, digests)
    text_indices = text_indices[is_run_start]
    offsets = offsets[np.append(is_run_start, True)]
    return make_records(
        _CHUNK_DTYPE,
        digest=digests[is_run_start],
        doc_id=text_keys[text_indices, 0],
        text_hash=text_keys[text_indices, 1],
        start=offsets[:-1] - text_offsets[text_indices],
        end=offsets[1:] - text_offsets[text_indices],
        is_repeat=False,
    )


def _mark_duplicates(chunks: np.ndarray) -> np.ndarray:
    order = np.argsort(chunks["digest"])
    doc_ids = chunks["doc_id"][order]
    marked = chunks.copy()
    marked["is_repeat"][order] |= doc_ids > arrays.reduce_per_run(
        np.minimum, doc_ids, arrays.run_starts(chunks["digest"][order])
    )
    return marked


def _find_duplicate_chunks(packets: pa.Table) -> pa.Table:
    chunks = _mark_duplicates(unpack(packets, _CHUNK_DTYPE))
    return pa.table(
        {
            name: chunks[name][chunks["is_repeat"]]
            for name in ("doc_id", "text_hash", "start", "end")
        }
    )
