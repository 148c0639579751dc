"""Find benchmark passages in training documents by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every few consecutive words and keeps the smallest hash of
each sliding window. Two texts that share a whole window keep the same hash there, so joining the kept fingerprints
misses no shared span of that length. Each hit is then extended to the benchmark windows around it and compared word
by word, which makes the result exact.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import let
from tillhouse.llm import spans
from tillhouse.llm.frames import (
    content_hash,
    null_to_empty,
    stash_columns,
    restore_columns,
    working_tables,
)
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.session import materialize_parquet

# A word: a run of ASCII letters, digits and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 4

# A fingerprint is one long, with the hash above the word's position, so that the minimum is the leftmost of a tie.
_POSITION_BITS = 28
_BLOOM_SLOT_BITS = 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
) -> DataFrame:
    """Add what each document shares with the items (`item_id`, `text`) of a benchmark.

    Words are compared with A to Z in lower case. A window is `window_words` consecutive words of an item, or all
    words of a shorter item. The new columns are `n_words`; `hit_spans`, the runs of words that lie in an occurrence
    of a window; `n_hit`, their number; and `item_ids`, the items whose windows occur, sorted as strings.

    Null and empty texts have no words, on either side. Rows that repeat an `item_id` are one item, and an item with
    a null id makes hits without being listed. Document ids play no part, so they may be null or repeated.
    """
    rows = stash_columns(
        documents,
        blob=content_hash(text),
        n_words=F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)),
    )
    return restore_columns(
        rows.join(
            _find_benchmark_hits(documents, benchmark, window_words, text),
            "blob",
            "left",
        ),
        documents,
        n_words=F.col("n_words").cast("long"),
        n_hit=spans.total_length(spans.empty_if_null("hit_spans")),
        hit_spans=spans.empty_if_null("hit_spans"),
        item_ids=F.coalesce("item_ids", F.array().cast("array<string>")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
) -> DataFrame:
    """The documents in which `find_contamination` finds no hit."""
    hits = _find_benchmark_hits(documents, benchmark, window_words, text)
    return restore_columns(
        stash_columns(documents, blob=content_hash(text)).join(
            hits, "blob", "left_anti"
        ),
        documents,
    )


def tokenize(text: Column | str) -> Column:
    lowered = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def winnow(words: Column, guarantee: int) -> Column:
    """Fingerprints such that every `guarantee` consecutive words hold one that depends on those words alone."""
    gram_words = min(NGRAM_SIZE, guarantee)

    def marked_gram(word: Column, place: Column) -> Column:
        following = [F.get(words, place + step) for step in range(1, gram_words)]
        return (
            F.shiftleft(F.xxhash64(F.lit(guarantee), word, *following), _POSITION_BITS)
            + place
        )

    def minima(grams: Column) -> Column:
        steps = range(1, guarantee - gram_words + 1)
        if not steps:
            return grams
        return F.transform(
            grams,
            lambda gram, place: F.least(
                gram, *[F.get(grams, place + step) for step in steps]
            ),
        )

    whole_windows = F.greatest(F.size(words) - guarantee + 1, F.lit(0))
    return F.array_distinct(
        F.slice(let(F.transform(words, marked_gram), minima), 1, whole_windows)
    )


def _find_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, text: str
) -> DataFrame:
    """`hit_spans` and `item_ids` for each distinct text that has any, from one pass that shuffles no text."""
    if window_words < 1:
        raise ValueError("A window must have at least one word")
    with working_tables(documents.sparkSession) as steps:
        windows = steps.write(_benchmark_windows(benchmark, window_words))
        guarantees = windows.agg(F.collect_set("guarantee")).first()[0] or [
            window_words
        ]
        fingerprints = _apply_bloom_filter(
            _fingerprint_documents(documents, text, sorted(guarantees)), windows
        )

        context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
        context = F.slice("words", context_start + 1, 2 * window_words - 1)
        anchors = fingerprints.withColumns(
            {"first": context_start, "context": context}
        ).drop("words")
        # However many items share a fingerprint, their windows can lie around it in only so many ways.
        shapes = aggregate_by_key(
            windows, ["hash"], F.collect_set(F.struct("lead", "size")).alias("shapes")
        )
        extended = anchors.join(shapes, "hash").select(
            "blob", "position", "first", "context", F.inline("shapes")
        )
        start = F.col("position") - F.col("lead")
        spelled = F.array_join(
            F.slice("context", start - F.col("first") + 1, F.col("size")), " "
        )
        candidates = extended.select(
            "blob",
            F.struct(start.alias("start"), (start + F.col("size")).alias("end")).alias(
                "span"
            ),
            F.when(start >= 0, spelled).alias("window"),
        )
        confirmed = candidates.join(
            windows.select("window", "item_id"), "window"
        ).groupBy("blob")
        gathered = confirmed.agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("items"),
        )
        hit_spans = spans.merged(F.col("spans"))
        item_ids = F.sort_array("items")
        return materialize_parquet(
            gathered.select(
                "blob", hit_spans.alias("hit_spans"), item_ids.alias("item_ids")
            )
        )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each item's windows, with the `hash` of the fingerprint that any copy has and the words that `lead` up to it.

    Short items need a shorter guarantee. Halving gives a few that suit all sizes, and documents are winnowed only
    for those in use.
    """
    guarantees = [window_words]
    while guarantees[-1] > 1:
        guarantees.append((guarantees[-1] + 1) // 2)
    words, size = F.col("words"), F.size("words")
    items = benchmark.select(
        F.col("item_id").cast("string"), tokenize("text").alias("words")
    ).filter(size > 0)
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(size - window_words, F.lit(0))),
        lambda start: F.concat_ws(
            " ", *[F.get(words, start + step) for step in range(window_words)]
        ),
    )
    distinct = items.select("item_id", F.explode(windows).alias("window")).distinct()
    marked = distinct.withColumn("words", F.split("window", " ")).withColumns(
        {
            "size": size,
            "guarantee": F.coalesce(
                *[F.when(size >= length, length) for length in guarantees]
            ),
            "mark": F.coalesce(
                *[
                    F.when(size >= length, winnow(words, length)[0])
                    for length in guarantees
                ]
            ),
        }
    )
    return _unpack_fingerprints(marked, "lead").drop("words")


def _fingerprint_documents(
    documents: DataFrame, text: str, guarantees: Sequence[int]
) -> DataFrame:
    texts = documents.select(
        content_hash(text).alias("blob"), tokenize(text).alias("words")
    )
    marked = texts.withColumn(
        "marks", F.concat(*[winnow(F.col("words"), length) for length in guarantees])
    )
    # A generator over a plain column is compiled, and so does not copy `words` for each fingerprint. Being an outer
    # one keeps the optimiser from winnowing a second time to filter out empty arrays.
    return _unpack_fingerprints(
        marked.select("blob", "words", F.explode_outer("marks").alias("mark")),
        "position",
    )


def _unpack_fingerprints(marked: DataFrame, position: str) -> DataFrame:
    low_bits = F.col("mark").bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    return marked.withColumns(
        {"hash": F.shiftrightunsigned("mark", _POSITION_BITS), position: low_bits}
    ).drop("mark")


def _apply_bloom_filter(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Drop, before any shuffle, nearly all fingerprints that the benchmark lacks and none that it has.

    The screen is a Bloom filter held as a table. It has at most 2^20 rows of two longs, whatever the benchmark's size.
    """
    slot = F.col("hash").bitwiseAND((1 << _BLOOM_SLOT_BITS) - 1)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int((hash >> {_BLOOM_SLOT_BITS + low}) & 63))"
            for low in (0, 6)
        )
    )
    screen = windows.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("bits"))
    passes = (slot == F.col("slot")) & (F.col("bits").bitwiseAND(bits) == bits)
    return fingerprints.join(F.broadcast(screen), passes, "left_semi")
