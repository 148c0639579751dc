"""Exact substring deduplication across documents using suffix arrays.

All occurrences of a substring are adjacent in a suffix array (Lee et al., "Deduplicating Training Data Makes
Language Models Better", 2022). Building one array for the whole corpus would run in a single task, so `suffix_shards`
partitions the passages that may contain duplicates, and each task sorts its shard's suffixes with `induced_sort`.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, spans
from tillhouse.llm.frames import choose_num_partitions, restore_columns, working_tables
from tillhouse.llm.induced_sort import MAX_DEPTH, sorted_suffixes
from tillhouse.llm.locations import to_local_path
from tillhouse.llm.packets import make_records
from tillhouse.llm.spill import SpillConfig, SpillableArray
from tillhouse.llm.suffix_shards import anchor_sizes, route_passages
from tillhouse.session import shared_folder, materialize_parquet

# A row with a null `piece` is a duplicate span. Otherwise, `piece` holds substrings that are first occurrences within
# this shard but still need to be compared across shards.
_SHARD_RESULT_SCHEMA = "doc_id long, text_hash long, start long, end long, piece binary"
_ORIGIN_DTYPE = np.dtype([("doc_id", "i8"), ("text_hash", "i8"), ("shift", "i8")])
# Per-byte states describing the substring, if any, that starts at each position in a shard.
_NOTHING, _STRING, _SPLIT_STRING, _REPEAT = range(4)
_NO_DOCUMENT = np.iinfo(np.int32).max
_SEPARATOR = b"\xff"


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 50,
    key: str = "doc_id",
    text: str = "text",
    *,
    corpus_bytes_per_shard: int = 8 << 20,
    crowd: int = 1024,
    space: SpillConfig | None = None,
) -> DataFrame:
    """Add each document's deduplicated UTF-8 text as `kept_bytes` and its duplicate byte spans as `removed`.

    A byte is removed if it falls within a `length`-byte substring that also occurs in a document with a smaller ID.
    Matches are found in the original input and never cross document boundaries. A span may end mid-character.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Duplicates within a document or
    between documents with the same ID are ignored. Documents with a null ID are unchanged and excluded from matching.

    The keyword-only arguments tune execution and do not affect the result. A passage shared by more than `crowd` texts
    is salted across several shards. Each shard's first occurrences are then reprocessed as a smaller corpus, using
    longer anchors to distinguish the contexts of a common phrase. A sort that exceeds the memory budget in `space`
    spills to the shared folder by default. If that is remote storage, pass a `space` with a mounted directory;
    otherwise shards are sorted in memory.
    """
    if not 8 <= length <= MAX_DEPTH:
        raise ValueError(f"length must be from 8 to {MAX_DEPTH}")
    spark = documents.sparkSession
    space = space or SpillConfig(to_local_path(shared_folder(spark)))
    texts_df = spans.select_keyed_texts(documents, key, text).withColumn(
        "start", F.lit(0).cast("long")
    )
    span_dfs = []
    is_copy = F.col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("route", "passage")
    )
    with working_tables(spark) as tables:
        for anchor_bytes in anchor_sizes(length):
            # After one pass, each substring comes from at most one document per shard, so the last pass skips salting.
            skew_threshold = None if span_dfs and anchor_bytes == length else crowd
            passages_df, total_bytes = route_passages(
                texts_df, length, anchor_bytes, skew_threshold, tables
            )
            num_shards = (
                total_bytes // corpus_bytes_per_shard + 1
                if span_dfs
                else choose_num_partitions(spark, total_bytes, corpus_bytes_per_shard)
            )
            sharded_df = passages_df.repartition(num_shards, "route").distinct()
            sorted_df = sharded_df.withColumn("is_copy", is_copy).sortWithinPartitions(
                "doc_id"
            )
            results_df = tables.write(
                sorted_df.mapInArrow(
                    partial(_deduplicate_shard, length, space), _SHARD_RESULT_SCHEMA
                )
            )
            span_dfs.append(results_df.filter(F.col("piece").isNull()))
            texts_df = (
                results_df.filter(F.col("piece").isNotNull())
                .drop("end")
                .withColumnRenamed("piece", "text")
            )
            if texts_df.isEmpty():
                break
        merged_spans_df = materialize_parquet(
            spans.merge_spans_per_text(reduce(DataFrame.union, span_dfs))
        )
    deduplicated_df = spans.apply_removals(documents, merged_spans_df, key, text)
    return restore_columns(
        deduplicated_df, documents, kept_bytes=F.col("kept"), removed=F.col("removed")
    )


def _deduplicate_shard(
    length: int, space: SpillConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate passages ordered by `doc_id`. Only the first of any identical passages is suffix-sorted."""
    shard = _Shard(length, space)
    for batch in batches:
        duplicates = batch.filter(batch["is_copy"])
        distinct = batch.filter(pc.invert(batch["is_copy"]))
        starts = duplicates["start"].to_numpy()
        yield _build_result_batch(
            duplicates, starts, starts + arrays.byte_sizes(duplicates["passage"])
        )
        for row_slice in arrays.slice_by_bytes(distinct["passage"], space.chunk):
            shard.add(distinct[row_slice])
    yield from shard.verdicts()


class _Shard:
    """Concatenated passages, with a substring state and document rank for each byte position."""

    def __init__(self, length: int, space: SpillConfig):
        self._length, self._space = length, space
        self._text = SpillableArray(space, np.uint8)
        self._states = SpillableArray(space, np.uint8)
        self._ranks = SpillableArray(space, np.int32)
        self._offsets = SpillableArray(space, np.int64)
        self._origins = SpillableArray(space, _ORIGIN_DTYPE)
        self._last_id, self._last_rank = 0, 0

    def add(self, passages: pa.RecordBatch) -> None:
        data, offsets = arrays.to_byte_buffer(
            pc.binary_join_element_wise(passages["passage"], b"", _SEPARATOR)
        )
        doc_ids = passages["doc_id"].to_numpy()
        passage_starts = self._text.size + offsets[:-1]
        ranks = self._last_rank + np.cumsum(
            np.diff(doc_ids, prepend=self._last_id) != 0
        )
        self._last_id, self._last_rank = doc_ids[-1], ranks[-1]
        run_lengths = np.column_stack(
            [np.diff(offsets) - self._length, np.full(len(doc_ids), self._length)]
        ).ravel()

        def expand_per_byte(passage_values: np.ndarray, tail_value: int) -> np.ndarray:
            return np.column_stack(
                [passage_values, np.full(len(doc_ids), tail_value)]
            ).repeat(run_lengths)

        is_split = passages["is_split"].to_numpy(zero_copy_only=False)
        shift = passages["start"].to_numpy() - passage_starts
        self._text.append(data)
        self._states.append(
            expand_per_byte(np.where(is_split, _SPLIT_STRING, _STRING), _NOTHING)
        )
        self._ranks.append(expand_per_byte(ranks, _NO_DOCUMENT))
        self._offsets.append(passage_starts)
        self._origins.append(
            make_records(
                _ORIGIN_DTYPE,
                doc_id=doc_ids,
                text_hash=passages["text_hash"].to_numpy(),
                shift=shift,
            )
        )

    def verdicts(self) -> Iterator[pa.RecordBatch]:
        text = self._text.finish()
        states = self._states.finish()
        offsets = self._offsets.finish()
        origins = self._origins.finish()
        for positions in self._repeated_positions(text):
            states[positions] = _REPEAT

        def to_document_spans(
            starts: np.ndarray, ends: np.ndarray, pieces: pa.Array | None = None
        ) -> pa.RecordBatch:
            origin = origins[np.searchsorted(offsets, starts, "right") - 1]
            return _build_result_batch(
                origin, starts + origin["shift"], ends + origin["shift"], pieces
            )

        def find_spans(state: int, chunk: slice) -> tuple[np.ndarray, np.ndarray]:
            boundaries = chunk.start + np.flatnonzero(
                np.diff(states[chunk] == state, prepend=False, append=False)
            )
            return boundaries[::2], boundaries[1::2] + self._length - 1

        def extract_bytes(
            starts: np.ndarray, ends: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.asarray(
                text[arrays.concat_ranges(starts, ends - starts)]
            ), arrays.sizes_to_offsets(ends - starts)

        for chunk in self._space.chunks(len(text)):
            yield to_document_spans(*find_spans(_REPEAT, chunk))
            starts, ends = find_spans(_SPLIT_STRING, chunk)
            if len(starts):
                yield to_document_spans(
                    starts, ends, arrays.from_byte_buffer(*extract_bytes(starts, ends))
                )

    def _repeated_positions(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield offsets of substrings seen in an earlier document. Equal substrings form one suffix array interval."""
        space, ranks = self._space, self._ranks.finish()
        suffixes, is_interval_start = SpillableArray(
            space, np.min_scalar_type(len(text))
        ), SpillableArray(space, bool)
        for positions, lcp in sorted_suffixes(text, self._length, space):
            suffixes.append(positions)
            is_interval_start.append(lcp < self._length)
        suffixes, is_interval_start = suffixes.finish(), is_interval_start.finish()

        def iter_suffix_chunks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            interval_ids = [-1]
            for chunk in space.chunks(len(text)):
                interval_ids = interval_ids[-1] + np.cumsum(is_interval_start[chunk])
                yield suffixes[chunk], interval_ids, ranks.take(suffixes[chunk])

        min_ranks = space.filled(
            np.count_nonzero(is_interval_start), _NO_DOCUMENT, np.int32
        )
        for _, interval_ids, rank in iter_suffix_chunks():
            np.minimum.at(min_ranks, interval_ids, rank)
        for positions, interval_ids, rank in iter_suffix_chunks():
            yield positions[(rank > min_ranks[interval_ids]) & (rank != _NO_DOCUMENT)]


def _build_result_batch(
    origins, starts: np.ndarray, ends: np.ndarray, pieces: pa.Array | None = None
) -> pa.RecordBatch:
    key_columns = {
        name: np.ascontiguousarray(origins[name]) for name in ("doc_id", "text_hash")
    }
    pieces = pa.nulls(len(starts), pa.binary()) if pieces is None else pieces
    return pa.record_batch(
        {**key_columns, "start": starts, "end": ends, "piece": pieces}
    )
