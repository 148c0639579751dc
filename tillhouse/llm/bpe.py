"""Encode and decode text with BPE vocabularies that use an end-of-word suffix and discard case and whitespace.

Results match the `tokenizers` library. Encoding and decoding each take a single pass with no shuffle. Token ids are
packed as little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    from_byte_buffer,
    slice_by_bytes,
    split_words,
)
from tillhouse.llm.bpe_trie import TrieEncoder, build_merge_tables
from tillhouse.llm.frames import stash_columns, restore_columns

ID_BYTES = 4

# Bytes of text per encoding slice. One trie is built per slice.
_TRIE_TEXT_BYTES = 4 << 20
_DECODED_ID_BYTES = 1 << 20
# An encoder clears its cache once it exceeds this size.
_MAX_CACHE_BYTES = 48 << 20

_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_BatchTransform = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(
    documents: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Tokenize each text and add `token_ids` and `n_tokens` columns.

    No special tokens are added and there is no truncation or padding. A special token that appears literally in a text
    maps to its id. Null, empty and blank texts have no tokens. Document ids and other columns are ignored, so they may
    be null or duplicated.
    """
    encode_udf = F.arrow_udf(
        _make_encoder(
            documents.sparkSession, _load_tokenizer_definition(tokenizer_path)
        ),
        "binary",
    )
    encoded_df = stash_columns(documents, ids=encode_udf(text))
    return restore_columns(
        encoded_df,
        documents,
        token_ids=F.col("ids"),
        n_tokens=_count_tokens(F.col("ids")),
    )


def decode(
    df: DataFrame, tokenizer_path: str | None = None, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column of space-separated tokens, including their end-of-word suffixes.

    Unknown ids are skipped, and null decodes to an empty string.
    """
    decode_udf = F.arrow_udf(
        _make_decoder(df.sparkSession, _load_tokenizer_definition(tokenizer_path)),
        "string",
    )
    return restore_columns(
        stash_columns(df, decoded=decode_udf(token_ids)), df, decoded=F.col("decoded")
    )


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one UDF, using one Python worker per task where chaining them would use two."""
    definition = _load_tokenizer_definition(tokenizer_path)
    encoder, decoder = (
        factory(documents.sparkSession, definition)
        for factory in (_make_encoder, _make_decoder)
    )

    @F.arrow_udf("ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in encoder(batches):
            for decoded in decoder(iter([packed_ids])):
                yield pa.StructArray.from_arrays(
                    [packed_ids[: len(decoded)], decoded], ["ids", "decoded"]
                )
                packed_ids = packed_ids[len(decoded) :]

    df = stash_columns(documents, both=round_trip_udf(text))
    ids = F.col("both.ids")
    return restore_columns(
        df,
        documents,
        token_ids=ids,
        n_tokens=_count_tokens(ids),
        decoded=F.col("both.decoded"),
    )


def _make_encoder(spark: SparkSession, definition: dict) -> _BatchTransform:
    model = definition["model"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merge_tables = spark.sparkContext.broadcast(
        build_merge_tables(model["vocab"], merges, model["end_of_word_suffix"])
    )
    preprocessing_config = definition | {"model": model | {"vocab": {}, "merges": []}}
    # Each Python worker deserializes a broadcast once, so its copy of this dict caches the encoder across tasks.
    worker_cache = spark.sparkContext.broadcast({})

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = TextEncoder(
                preprocessing_config, TrieEncoder(**merge_tables.value)
            )
        encoder = worker_cache.value["encoder"]
        for texts in batches:
            yield from (
                encoder.encode(texts[rows])
                for rows in slice_by_bytes(texts, _TRIE_TEXT_BYTES)
            )

    return encode_batches


def _make_decoder(spark: SparkSession, definition: dict) -> _BatchTransform:
    token_to_id = definition["model"]["vocab"] | {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    vocab = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.string())
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                _ids_to_token_text(ids[rows], vocab.value)
                for rows in slice_by_bytes(ids, _DECODED_ID_BYTES)
            )

    return decode_batches


class TextEncoder:
    """Encodes batches of texts, processing each distinct run of non-whitespace characters once.

    Runs are cached across batches, up to `max_cache_bytes`, so each batch's trie holds only words from uncached runs.
    """

    def __init__(
        self,
        definition: dict,
        word_encoder: TrieEncoder,
        max_cache_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._words = word_encoder
        self._remembered_bytes = max_cache_bytes
        self._forget()
        self._special = {
            t["content"]: t["id"].to_bytes(ID_BYTES, "little")
            for t in definition["added_tokens"]
        }
        special_token_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_special = re.compile(f"({special_token_pattern})").split
        self._split_latin = regex.compile(
            definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        ).findall
        # Text below U+0250 is already NFC-normalized, and all Unicode versions agree on its case and character classes.
        self._needs_library = re.compile(
            rf"[^\x00-\u024f]|{special_token_pattern}"
        ).search
        tokenizer = Tokenizer.from_str(json.dumps(definition | {"added_tokens": []}))
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer[0].pre_tokenize_str

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._runs.nbytes + self._ids.nbytes > self._remembered_bytes:
            self._forget()
        runs = split_words(texts)
        cache_indices = self._remember(runs.distinct.cast(pa.large_string()))
        packed_ids, offsets = to_byte_buffer(self._ids.take(cache_indices[runs.codes]))
        return from_byte_buffer(packed_ids, offsets[runs.offsets])

    def _forget(self) -> None:
        self._runs, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _remember(self, runs: pa.Array) -> np.ndarray:
        """Encode and cache any of the distinct `runs` that are not yet cached, and return each run's cache index."""
        run_indices = pc.index_in(self._runs, runs).fill_null(-1).to_numpy()
        cache_indices = np.full(len(runs), -1)
        cache_indices[run_indices[run_indices >= 0]] = np.flatnonzero(run_indices >= 0)
        new_runs = runs.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._runs) + np.arange(len(new_runs))
        new_ids = self._encode_runs(new_runs)
        self._runs, self._ids = pa.concat_arrays(
            [self._runs, new_runs]
        ), pa.concat_arrays([self._ids, new_ids])
        return cache_indices

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        words_per_run = [
            (
                self._split_any(run)
                if self._needs_library(run)
                else self._split_latin(run.lower())
            )
            for run in runs.to_numpy(zero_copy_only=False)
        ]
        ids = (
            self._words.encode(
                set(chain.from_iterable(words_per_run)).difference(self._special)
            )
            | self._special
        )
        return pa.array(
            [b"".join(map(ids.get, words)) for words in words_per_run],
            pa.large_binary(),
        )

    def _split_any(self, run: str) -> list[str]:
        words = []
        for part in self._split_special(run):
            words += (
                [part]
                if part in self._special
                else [word for word, _ in self._split(self._normalize(part))]
            )
        return words


def _ids_to_token_text(packed_ids: pa.Array, vocab: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(packed_ids)
    if np.any(offsets % ID_BYTES):
        raise ValueError(f"Token ids must be {ID_BYTES} bytes each")
    tokens = vocab.take(np.minimum(data.view("<u4"), len(vocab) - 1))
    offsets = offsets // ID_BYTES
    if tokens.null_count:
        tokens, offsets = (
            tokens.drop_null(),
            sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[offsets],
        )
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), " ")


def _count_tokens(token_ids: Column) -> Column:
    return (F.length(token_ids) / ID_BYTES).cast("long")


def _load_tokenizer_definition(tokenizer_path: str | None) -> dict:
    """Load the tokenizer JSON, raising `ValueError` unless this module can reproduce its output exactly."""
    path = tokenizer_path or default_tokenizer_path()
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    options = ("single_word", "lstrip", "rstrip", "normalized")
    special_tokens_supported = not any(
        token[option] for token in definition["added_tokens"] for option in options
    )
    match definition:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {"type": "Split", "behavior": "Removed", "invert": True},
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "dropout": None,
                "end_of_word_suffix": str(),
                "ignore_merges": False,
            },
            "decoder": None,
        } if (
            normalizers == _NORMALIZER and special_tokens_supported
        ):
            return definition
    raise ValueError(f"{path} is not a lower-casing byte-pair tokenizer with word ends")
