"""Partition a corpus so that identical substrings of a given length are co-located in one shard.

Each substring has an *anchor*: its 24-byte window with the smallest hash, known as a minimizer (Roberts et al., 2004).
Identical substrings have the same anchor, and adjacent substrings usually do too. A substring whose anchor occurs in
only one text has no duplicate elsewhere and is skipped. The rest are routed by their anchor's `home`, the corpus
segment where it first occurs, so a long duplicate is shuffled as a few passages rather than as individual substrings.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.frames import choose_num_partitions
from tillhouse.llm.packets import PACKET_SCHEMA, pack, make_records, unpack
from tillhouse.session import IntermediateTables

PASSAGE_SCHEMA = "route long, is_split boolean, doc_id long, text_hash long, start long, passage binary"

# Anchor hash, location (block ID in the high bits, segment index in the low 16), and number of texts containing it.
_ANCHOR_OCCURRENCE_DTYPE = np.dtype([("anchor", "u8"), ("home", "i8"), ("texts", "u4")])
_SEGMENT_BITS = 16
_SEGMENT_BYTES = 4 << 10
_BLOCK_BYTES = 4 << 20
_BUCKET_TEXT_BYTES = 8 << 20
# Number of substrings to anchor at a time, small enough that a position fits in 16 bits.
_SLICE_SIZE = 60_000


class AnchorRuns(NamedTuple):
    """Runs of substrings sharing an anchor: the half-open range of start offsets, anchor hash and text index."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray


def anchor_sizes(length: int) -> list[int]:
    """Return the anchor size in bytes for each pass, increasing from the default size up to `length`."""
    sizes = [min(length // 8, 3) * 8]
    while sizes[-1] < length:
        sizes.append(length - (length - sizes[-1]) // 3)
    # The first pass must salt hot anchors, so there is always a later pass that can skip salting.
    return sizes if len(sizes) > 1 else sizes * 2


def route_passages(
    texts_df: DataFrame,
    length: int,
    anchor_bytes: int,
    skew_threshold: int | None,
    tables: IntermediateTables,
) -> tuple[DataFrame, int]:
    """Return `PASSAGE_SCHEMA` rows covering all substrings that may occur in two texts, and the corpus size in bytes.

    `start` is the offset of each `text` in its document. Longer anchors change more often, so sizes are weighted
    accordingly.

    Identical substrings get the same `route` unless more than `skew_threshold` texts share their anchor. Those are
    salted across routes of about that many texts and flagged `is_split`. Each block emits an anchor only once, which
    avoids hot keys when aggregating anchors.
    """
    size = F.octet_length("text")
    weight = (length - anchor_sizes(length)[0] + 2) // (length - anchor_bytes + 2)
    sized_df = texts_df.filter(size >= length).withColumn("size", size * weight)
    blocks_df = tables.write(
        sized_df.withColumn(
            "block", F.arrow_udf(_assign_block_ids, "long").asNondeterministic()("size")
        )
    )
    total_bytes = blocks_df.agg(F.sum("size")).first()[0] or 0
    buckets = choose_num_partitions(
        texts_df.sparkSession, total_bytes, _BUCKET_TEXT_BYTES
    )
    occurrences_df = blocks_df.select("block", "text").mapInArrow(
        partial(_sightings, length, anchor_bytes, buckets), PACKET_SCHEMA
    )
    shared_df = tables.write(
        occurrences_df.groupBy("target").applyInArrow(
            _find_shared_anchors, PACKET_SCHEMA
        )
    )

    def process_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        return _extract_passages(
            block,
            unpack(packets, _ANCHOR_OCCURRENCE_DTYPE),
            length,
            anchor_bytes,
            skew_threshold,
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(shared_df.groupBy("target"))
        .applyInArrow(process_block, PASSAGE_SCHEMA),
        total_bytes,
    )


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> AnchorRuns:
    """Find the anchors of all `length`-byte substrings in concatenated texts. Each text must be at least that long."""
    window_size = length - anchor_bytes + 1
    u32_view, u64_view = (
        np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=(1,))
        for size in (4, 8)
    )
    anchor_offsets = np.empty(len(data) - length + 1, np.int32)
    indices = np.arange(_SLICE_SIZE + window_size, dtype=np.uint32)
    for start in range(0, len(anchor_offsets), _SLICE_SIZE):
        prefixes = u32_view[
            start : min(start + _SLICE_SIZE, len(anchor_offsets)) + window_size - 1
        ]
        packed_keys = (
            prefixes * np.uint32(0x9E3779B1) & np.uint32(0xFFFF0000)
        ) | indices[: len(prefixes)]
        anchor_offsets[start : start + _SLICE_SIZE] = (
            arrays.sliding_min(packed_keys, window_size) & 0xFFFF
        ) + start
    anchor_offsets[
        arrays.concat_ranges(
            offsets[1:-1] - length + 1, np.full(len(offsets) - 2, length - 1)
        )
    ] = -1

    boundaries = np.append(arrays.run_starts(anchor_offsets), len(anchor_offsets))
    valid_runs = np.flatnonzero(anchor_offsets[boundaries[:-1]] >= 0)
    starts = boundaries[valid_runs]
    anchors = np.zeros(len(valid_runs), np.uint64)
    positions = anchor_offsets[starts].astype(np.intp)
    for byte_offset in range(0, anchor_bytes, 8):
        anchors = arrays.mix64(
            anchors ^ u64_view[positions + min(byte_offset, anchor_bytes - 8)]
        )
    return AnchorRuns(
        starts,
        boundaries[valid_runs + 1],
        anchors,
        np.searchsorted(offsets, starts, "right") - 1,
    )


def _assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Assign consecutive rows to blocks of a few megabytes each, based only on their size."""
    first_block_id = TaskContext.get().partitionId() << 20
    bytes_seen = 0
    for sizes in batches:
        offsets = bytes_seen + arrays.sizes_to_offsets(sizes.to_numpy())
        bytes_seen = offsets[-1]
        yield pa.array(first_block_id + offsets[:-1] // _BLOCK_BYTES)


def _sightings(
    length: int, anchor_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        block_starts = arrays.run_starts(block_ids)
        for start, size in zip(
            block_starts, np.diff(block_starts, append=len(block_ids)), strict=True
        ):
            runs = find_anchors(
                *arrays.to_byte_buffer(batch["text"].slice(start, size)),
                length,
                anchor_bytes,
            )
            order = np.argsort(runs.anchors)
            group_starts = arrays.run_starts(runs.anchors[order])
            text_ids = runs.owners[order]
            text_id_range = np.maximum.reduceat(
                text_ids, group_starts
            ) - np.minimum.reduceat(text_ids, group_starts)
            segments = (
                np.minimum.reduceat(runs.starts[order], group_starts)
                // _SEGMENT_BYTES
                % (1 << _SEGMENT_BITS)
            )
            occurrences = make_records(
                _ANCHOR_OCCURRENCE_DTYPE,
                anchor=runs.anchors[order[group_starts]],
                home=(block_ids[start] << _SEGMENT_BITS) + segments,
                # An upper bound on the text count that still distinguishes exactly between one text and several.
                texts=np.minimum(
                    text_id_range + 1, np.diff(group_starts, append=len(order))
                ),
            )
            yield pack(occurrences, (occurrences["anchor"] >> 32) * buckets >> 32)


def _find_shared_anchors(packets: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple texts, with their text count and first location."""
    occurrences = unpack(packets, _ANCHOR_OCCURRENCE_DTYPE)
    occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    group_starts = arrays.run_starts(occurrences["anchor"])
    source_blocks = occurrences["home"] >> _SEGMENT_BITS
    occurrences["home"] = arrays.reduce_per_run(
        np.minimum, occurrences["home"], group_starts
    )
    occurrences["texts"] = arrays.reduce_per_run(
        np.add, occurrences["texts"].astype(np.int64), group_starts
    ).clip(max=2**32 - 1)
    is_shared = occurrences["texts"] > 1
    return pa.Table.from_batches(
        [pack(occurrences.compress(is_shared), source_blocks[is_shared])]
    )


def _extract_passages(
    block: pa.Table,
    shared_anchors: np.ndarray,
    length: int,
    anchor_bytes: int,
    skew_threshold: int | None,
) -> pa.Table:
    data, offsets = arrays.to_byte_buffer(block["text"].combine_chunks())
    runs = find_anchors(data, offsets, length, anchor_bytes)
    match_indices = arrays.index_in(shared_anchors["anchor"], runs.anchors)
    starts, ends, _, text_ids = (column[match_indices >= 0] for column in runs)
    shared_anchors = shared_anchors.take(match_indices[match_indices >= 0])

    # Round up to a power of two so that anchors in the same passage usually get the same number of salts.
    num_salts = (
        2
        ** np.ceil(
            np.log2(
                np.ceil(
                    shared_anchors["texts"]
                    / (skew_threshold or shared_anchors["texts"])
                )
            )
        )
    ).astype(np.uint64)
    salts = arrays.mix64(text_ids + (block["block"][0].as_py() << 20)) % num_salts
    routes = (arrays.mix64(shared_anchors["home"]) + salts).view(np.int64)

    # Also cap passage length, because sorting a run of identical bytes takes one step per byte.
    is_start = arrays.changes(
        routes, num_salts > 1, (starts - offsets[text_ids]) // (2 * _SEGMENT_BYTES)
    )
    is_start[1:] |= starts[1:] != ends[:-1]
    is_end = np.roll(is_start, -1)
    passages = [
        data[start:end].tobytes()
        for start, end in zip(starts[is_start], ends[is_end] + length - 1, strict=True)
    ]
    return pa.table(
        {
            "route": routes[is_start],
            "is_split": num_salts[is_start] > 1,
            "doc_id": block["doc_id"].take(text_ids[is_start]),
            "text_hash": block["text_hash"].take(text_ids[is_start]),
            "start": starts[is_start]
            + (block["start"].to_numpy() - offsets[:-1])[text_ids[is_start]],
            "passage": pa.array(passages, pa.binary()),
        }
    )
