"""Queries that run each corpus operator on its full input table and summarize the output as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    chunk_dedup,
    decontamination,
    near_duplicates,
    secret_scan,
    sharding,
    spans,
    suffix_dedup,
    toxicity,
    warc,
)
from tillhouse.llm.frames import null_to_empty
from tillhouse.llm.tables import (
    is_held_out,
    read_table,
    table_path,
    read_training_labels,
)
from tillhouse.session import scratch_folder, materialize_parquet

NUM_SHARDS = 24
ID_BYTES = 8


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, then read back and summarize the records."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        F.col("fields")[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return warc.resolve_revisits(
        materialize_parquet(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    return bpe.encode_and_decode(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose row counts differ by at most one."""
    return sharding.shard_table(
        spark, table_path(data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (_text_bytes() + ID_BYTES).alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document using a new scan ledger. Spans for base rules cover the whole match."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(*base_kinds), finding.match_start).otherwise(
            finding.start
        )
        rank = F.array_position(
            F.lit([rule.kind for rule in secret_scan.RULES]), finding.kind
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def format_spans(findings: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(findings, to_span))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    ledger = secret_scan.ScanLedger(spark, scratch_folder(spark, "ledger"))
    return secret_scan.find_secrets(_read_documents(spark, data_dir), ledger).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, using content-defined chunking."""
    return chunk_dedup.remove_repeated_chunks(_read_documents(spark, data_dir)).select(
        "doc_id", *_removal_counts(), F.col("kept_text").alias("text")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that appears in an earlier document, and summarize the remaining text."""
    return suffix_dedup.remove_repeated_strings(
        _read_documents(spark, data_dir), length=50
    ).select(
        "doc_id", *_removal_counts(), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a neural network trained without the labels of the 20% holdout set."""
    documents = _read_documents(spark, data_dir)
    model = toxicity.train(documents, read_training_labels(spark, data_dir))
    return toxicity.score(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% Jaccard similarity on three-word shingles, marking each cluster's first `kept`."""
    clustered = near_duplicates.find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, percent=85
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _text_bytes() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long")


def _removal_counts() -> list[Column]:
    return [
        _text_bytes().alias("n_bytes"),
        spans.total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
