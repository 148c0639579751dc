"""Column expressions on arrays of spans: structs with a zero-based `start` and an exclusive `end`.

Apart from sorting, each runs in time linear in the text length and span count, so very long texts are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import let
from tillhouse.llm.frames import null_to_empty, stash_columns, stashed_column_name

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def empty_if_null(spans: Column | str) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(bounds, merge_intervals).cast(SPANS_TYPE)


def total_length(spans: Column | str) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Return `text` as UTF-8 bytes with each byte span replaced by `replacement`. Spans must already be merged."""

    def extract_gaps(args: Column) -> Column:
        starts = F.array_prepend(args["runs"]["end"], F.lit(0).cast("long"))
        ends = F.array_append(
            args["runs"]["start"], F.length(args["bytes"]).cast("long")
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: args["bytes"]
            .substr(start + 1, end - start)
            .cast("string"),
        )

    args = F.struct(text.cast("binary").alias("bytes"), spans.alias("runs"))
    return F.array_join(let(args, extract_gaps), replacement).cast("binary")


def select_keyed_texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, skipping null keys and texts. The hash disambiguates duplicate IDs."""
    non_null_df = documents.filter(F.col(key).isNotNull() & F.col(text).isNotNull())
    return non_null_df.select(F.col(key).cast("long"), F.xxhash64(text), text).toDF(
        "doc_id", "text_hash", "text"
    )


def merge_spans_per_text(spans_df: DataFrame) -> DataFrame:
    """Group `start`/`end` rows by `doc_id` and `text_hash`, and merge them into a `removed` span array."""
    grouped_df = spans_df.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )
    return grouped_df.withColumn("removed", merged(F.col("removed")))


def apply_removals(
    documents: DataFrame, spans_df: DataFrame, key: str, text: str
) -> DataFrame:
    """Return every document with its original columns stashed, plus its `removed` spans and remaining `kept` bytes."""
    keyed_df = stash_columns(
        documents, doc_id=F.col(key).cast("long"), text_hash=F.xxhash64(text)
    )
    joined_df = keyed_df.join(spans_df, ["doc_id", "text_hash"], "left").withColumn(
        "removed", empty_if_null("removed")
    )
    return joined_df.withColumn(
        "kept",
        replace_spans(
            null_to_empty(stashed_column_name(documents, text)), F.col("removed")
        ),
    )
