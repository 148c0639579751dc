"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on HyperMinHash sketches.

Identical texts are deduplicated first. Texts that match on a band of registers share a bucket and are compared in two
phases, neither of which materializes all pairs in a bucket:

1. Compare each member with its bucket's leader. This takes linear time and connects close copies in groups of any size.
2. If a bucket still spans several components, compare the members outside the largest component with each other and
   with those inside it. The work is split into bounded tiles distributed across the cluster, so no edges are lost
   and bucket sizes are not capped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, hyperminhash
from tillhouse.llm.frames import (
    content_hash,
    stash_columns,
    restore_columns,
    working_tables,
)
from tillhouse.llm.shingle_sets import Candidate, shingle_sets, find_spanning_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.session import materialize_parquet

TILE_MEMBERS = 256

# A member with more shingles than this is weighted as multiple members, which also bounds a tile's size in bytes.
_MEMBER_SHINGLES = 4096
_SLICE_BYTES = 2 << 20


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text_col: str = "text",
    *,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's smallest id) and `kept` (whether the row has that id).

    Two documents share an edge if their word shingle sets have a Jaccard similarity of at least `percent`; see
    `shingle_sets`. Every edge is verified against the full sets, and the false negative rate for a pair exactly at
    the threshold is below 1 in 100,000. Null, empty and blank texts never match.

    Each row is treated as a document, even if its id is duplicated, and all rows tied for the smallest id are `kept`.
    Rows with null ids can match but sort last; a component with only null ids gets a null `component_id`.
    """
    clusters = _cluster_texts(
        documents, shingle_words, percent, key, text_col, tile_members
    )
    return restore_columns(
        _label_documents(documents, clusters, key, text_col),
        documents,
        n_shingles=F.col("n_shingles"),
        component_id=F.col("component_id"),
        kept=F.col("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, even if ids tie, plus all rows without words."""
    clusters = _cluster_texts(
        documents, shingle_words, percent, key, text_col, TILE_MEMBERS
    )
    deduplicated = _label_documents(documents, clusters, key, text_col).filter("kept")
    if not clusters.filter("is_tied").isEmpty():
        deduplicated = deduplicated.filter(~F.col("is_tied")).unionByName(
            deduplicated.filter("is_tied").dropDuplicates(["component"])
        )
    return restore_columns(deduplicated, documents)


def _label_documents(
    documents: DataFrame, clusters: DataFrame, key: str, text_col: str
) -> DataFrame:
    joined = stash_columns(
        documents, blob=content_hash(text_col), own_id=F.col(key)
    ).join(clusters, "blob", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest_id")).otherwise(
        F.col("own_id")
    )
    return joined.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("own_id"))}
    )


def _cluster_texts(
    documents: DataFrame,
    shingle_words: int,
    percent: int,
    key: str,
    text_col: str,
    tile_members: int,
) -> DataFrame:
    """Return each distinct text's `n_shingles` and `component`, the component's `smallest_id`, and whether it is tied."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and percent must be above 0 and at most 100"
        )
    hashed_docs = documents.select(
        content_hash(text_col).alias("blob"),
        F.col(key).alias("id"),
        F.col(text_col).alias("text"),
    )
    with working_tables(documents.sparkSession) as staging:
        texts = staging.write(_distinct_texts(hashed_docs, shingle_words, percent))
        members = staging.write(_bucket_members(texts))
        candidates = texts.select("blob", "node").join(
            members.select("node").distinct(), "node", "left_semi"
        )
        candidate_texts = (
            hashed_docs.join(candidates, "blob")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        profiles = staging.write(
            candidate_texts.select(
                "node", _shingle_profile(shingle_words).alias("of")
            ).select("node", "of.*")
        )

        components = connected_components(
            _find_similarity_edges(_leader_comparisons(members), profiles, percent)
        )
        non_leaders = staging.write(
            _with_components(
                members.filter(F.col("node") != F.col("leader")), components
            )
        )
        tile_edges = staging.write(
            _find_similarity_edges(
                _tile_comparisons(non_leaders, tile_members), profiles, percent
            )
        )
        clustered = _with_components(texts.drop("buckets"), components)
        if not tile_edges.isEmpty():
            clustered = _with_components(
                clustered.withColumn("node", F.col("component")),
                connected_components(tile_edges),
            )
        return materialize_parquet(_with_smallest_ids(staging.write(clustered)))


def _distinct_texts(
    hashed_docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return one row per distinct text, with a `node` id, LSH `buckets` and `claim` (see `_with_smallest_ids`)."""

    @F.arrow_udf("n_shingles long, buckets array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, offsets, registers in _sketch_batches(batches, shingle_words):
            sizes = np.diff(offsets)
            keys = hyperminhash.band_keys(
                registers[sizes > 0], hyperminhash.choose_band_size(percent / 100)
            )
            buckets = pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(sizes > 0) * keys.shape[1], keys.ravel()
            )
            yield pa.StructArray.from_arrays(
                [sizes, buckets], ["n_shingles", "buckets"]
            )

    sketched = hashed_docs.select("blob", "id", compute_buckets("text").alias("sketch"))
    id_counts = sketched.groupBy("blob", "id").agg(
        F.count("*").alias("rows"), F.first("sketch").alias("sketch")
    )
    id_sort_key = F.struct(F.isnull("id").alias("is_null"), "id", "rows")
    texts = id_counts.groupBy("blob").agg(
        F.min(id_sort_key).alias("claim"), F.first("sketch").alias("sketch")
    )
    return texts.select(
        F.monotonically_increasing_id().alias("node"), "blob", "claim", "sketch.*"
    )


def _shingle_profile(shingle_words: int) -> Column:
    @F.arrow_udf("sketch binary, shingles binary")
    def build_profiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes, offsets, registers in _sketch_batches(batches, shingle_words):
            shingles = arrays.from_byte_buffer(
                hashes.view(np.uint8), hashes.itemsize * offsets
            )
            columns = [pa.array(map(bytes, registers), pa.binary()), shingles]
            yield pa.StructArray.from_arrays(columns, ["sketch", "shingles"])

    return build_profiles("text")


def _sketch_batches(
    batches: Iterator[pa.Array], shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for texts in batches:
        for row_slice in arrays.slice_by_bytes(texts, _SLICE_BYTES):
            hashes, offsets = shingle_sets(texts[row_slice], shingle_words)
            yield hashes, offsets, hyperminhash.build_sketches(hashes, offsets)


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members and `leader` of each multi-member bucket, deduplicating buckets with identical members."""
    entries = texts.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    shared_buckets = buckets.filter(F.col("leader") != F.col("last"))
    distinct_buckets = shared_buckets.groupBy("leader", "roster").agg(
        F.min("bucket").alias("bucket")
    )
    return entries.join(distinct_buckets.drop("roster"), "bucket")


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.drop("component").join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _leader_comparisons(members: DataFrame) -> DataFrame:
    pairs = (
        members.filter(F.col("node") != F.col("leader"))
        .select("leader", "node")
        .distinct()
    )
    exploded = pairs.select(
        F.array("leader", "node").alias("meeting"),
        F.explode(F.array("leader", "node")).alias("node"),
    )
    return exploded.withColumns({"is_guest": F.lit(False), "component": F.col("node")})


def _tile_comparisons(members: DataFrame, tile_members: int) -> DataFrame:
    """Hash-partition each bucket into tiles, with its largest component in the last tiles and the rest in the first.

    Two tiles are compared unless both belong to the largest component. `is_guest` marks the higher-numbered tile.
    """
    weight = F.ceil(F.col("n_shingles") / _MEMBER_SHINGLES)
    weights = members.groupBy("bucket", "component").agg(F.sum(weight).alias("weight"))
    outer_tiles = F.ceil((F.sum("weight") - F.max("weight")) / tile_members)
    inner_tiles = F.ceil(F.max("weight") / tile_members)
    largest = F.max(F.struct("weight", "component"))["component"]
    layout_aggs = (
        outer_tiles.alias("outer"),
        inner_tiles.alias("inner"),
        largest.alias("largest"),
    )
    layouts = aggregate_by_key(weights, ["bucket"], *layout_aggs)

    n_outer = F.col("outer")
    n_inner = F.col("inner")
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    tile = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_tiles = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tiled = members.join(layouts.filter(n_outer > 0), "bucket").select(
        "bucket",
        "node",
        "component",
        tile.alias("tile"),
        F.explode(paired_tiles).alias("partner"),
    )
    comparison_key = F.array(
        "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return tiled.withColumns(
        {"meeting": comparison_key, "is_guest": F.col("tile") > F.col("partner")}
    )


def _find_similarity_edges(
    comparisons: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    candidates = comparisons.join(profiles, "node").select(
        "meeting", *Candidate._fields
    )
    partitioned = candidates.repartition("meeting").sortWithinPartitions(
        "meeting", "is_guest"
    )
    return partitioned.mapInArrow(
        partial(_compare_candidates, percent), "node long, other long"
    )


def _compare_candidates(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.slice_by_bytes(batch["shingles"], _SLICE_BYTES)
    )
    rows = (
        row for chunk in chunks for row in zip(*chunk.to_pydict().values(), strict=True)
    )
    groups = (
        [Candidate(*row[1:]) for row in group_rows]
        for _, group_rows in groupby(rows, itemgetter(0))
    )
    for edges in batched(
        (edge for members in groups for edge in find_spanning_edges(members, percent)),
        10_000,
    ):
        yield pa.record_batch(list(np.array(edges, np.int64).T), ["node", "other"])


def _with_smallest_ids(clustered: DataFrame) -> DataFrame:
    """Add each component's smallest id, using the `claim` of each text: its smallest id (nulls last) and row count."""
    id_counts = clustered.groupBy("component", "claim.is_null", "claim.id").agg(
        F.sum("claim.rows").alias("rows")
    )
    min_ids = aggregate_by_key(
        id_counts,
        ["component"],
        F.min(F.struct("is_null", "id", "rows")).alias("winner"),
    )
    is_tied = (F.col("winner.rows") > 1) & (F.col("n_shingles") > 0)
    return clustered.join(min_ids, "component").select(
        "blob",
        "n_shingles",
        "component",
        F.col("winner.id").alias("smallest_id"),
        is_tied.alias("is_tied"),
    )
