"""Test BPE encoding and decoding against `tokenizers`, and the trie encoder against naive pairwise merging."""

import json
import random
import struct
from itertools import pairwise, product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    get_physical_plan,
    random_text,
    run_sql,
)
from tests.support import frame, collect_values
from tillhouse.llm import bpe, bpe_trie


def _ids(packed: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed)]


def _encode_then_decode(texts):
    return bpe.decode(bpe.encode(texts))


@pytest.mark.parametrize("round_trip", [_encode_then_decode, bpe.encode_and_decode])
def test_token_ids_and_decoded_text_match_reference_tokenizer(
    spark, small_extract, round_trip
):
    rng = random.Random(1)
    code_points = [
        *range(0x600),
        *rng.sample(range(0x600, 0xD800), 3000),
        *rng.sample(range(0xE000, 0x20000), 3000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[text for (text,) in run_sql("SELECT text FROM documents", small_extract)],
        "It's they'RE'll ''s 3.14 a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> </w> a</w>",
        " ".join(f"A{chr(code)}b {chr(code)} 1{chr(code)}!" for code in code_points),
        "a" * 5001 + " " + "=" * 3000,
        random_text(2, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "same id"), (1, "same id")]
    result_df = round_trip(documents(spark, rows))
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    for row, (_, text) in zip(collect_in_input_order(result_df), rows, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (_ids(row["token_ids"]), row["n_tokens"]) == (expected, len(expected))
        assert row["decoded"] == tokenizer.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize(
    ("remembered_bytes", "last_trie"),
    [(0, {"the", "shop", "opens"}), (1 << 20, {"opens"})],
)
def test_cache_avoids_reencoding_without_changing_token_ids(
    remembered_bytes, last_trie
):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    config = json.loads(tokenizer.to_str())
    tables = bpe_trie.build_merge_tables(
        *map(config["model"].get, ("vocab", "merges", "end_of_word_suffix"))
    )
    trie_spy = Mock(wraps=bpe_trie.TrieEncoder(**tables))
    encoder = bpe.TextEncoder(config, trie_spy, remembered_bytes)
    for texts in (
        [None],
        ["the shop closes", *EDGE_CASE_TEXTS],
        EDGE_CASE_TEXTS[::-1],
        [""],
        ["opens the shop"],
    ):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(_ids, encoder.encode(pa.array(texts, pa.string())).to_pylist()))
            == expected
        )
    trie_spy.encode.assert_called_with(last_trie)


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    result_df = bpe.decode(bpe.encode(frame(spark, "text string, N_TOKENS string")))
    assert (result_df.columns, result_df.count()) == (
        ["text", "token_ids", "n_tokens", "decoded"],
        0,
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_decode_skips_unknown_ids_and_treats_null_as_empty(spark):
    encoded_df = frame(
        spark, "token_ids binary", (struct.pack("<3I", 0, 4_000_000_000, 1),), (None,)
    )
    assert collect_values(bpe.decode(encoded_df), "decoded") == ["", '! "']


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"added_tokens": [], "model": {"type": "Unigram"}})
    )
    with pytest.raises(ValueError, match="other.json"):
        bpe.encode(frame(spark, "text string"), str(tmp_path / "other.json"))


def test_trie_stores_common_prefix_once():
    trie = bpe_trie.build_trie([b"car", b"card", b"care", b"cat", b"do"])
    assert bytes((trie.symbols % bpe_trie.WORD_END).tolist()) == b"carrdetdo"
    assert trie.depths.tolist() == [1, 2, 3, 3, 4, 4, 3, 1, 2]


@pytest.mark.parametrize("seed", range(8))
def test_trie_encoder_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    symbols = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < 25:
        left = rng.choice([symbol for symbol in symbols[:12] if "$" not in symbol])
        right = rng.choice(symbols[:12])
        if left + right not in symbols:
            symbols.append(left + right)
            merges.append((left, right))
    alphabet = bpe_trie.byte_alphabet()
    vocabulary = list(
        dict.fromkeys(
            [*alphabet, *[character + "$" for character in alphabet], *symbols]
        )
    )
    tables = bpe_trie.build_merge_tables(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges, "$"
    )
    all_words = {
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    }

    for word, packed in bpe_trie.TrieEncoder(**tables).encode(all_words).items():
        tokens = [*word[:-1], word[-1] + "$"]
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            _, i = min(candidates)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        assert [vocabulary[token_id] for token_id in _ids(packed)] == tokens
