"""Batch byte-pair encoding of words by trie traversal.

Dropping the last token of an encoding gives the encoding of the remaining prefix (van Antwerpen and Neubeck, "So many
tokens, so little time", 2024). A prefix can therefore be represented by its last token: the unique token ending there
that is compatible with the preceding token, meaning no merge crosses their boundary. This state propagates from each
trie node to its children, so a prefix is encoded once regardless of how many words share it.
"""

import math
import struct
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets

# A symbol is a byte value, plus this offset if it ends a word. Tokens are ranked symbols first, then in merge order.
WORD_END = 256
NUM_SYMBOLS = 2 * WORD_END

_NO_TOKEN = -1
_CACHE_SIZE = 1 << 17


class Trie(NamedTuple):
    """Trie nodes in depth-first order, stored as each node's incoming symbol and 1-based depth."""

    symbols: np.ndarray
    depths: np.ndarray


def build_trie(words: Sequence[bytes]) -> Trie:
    """Build a trie from distinct, sorted, non-empty words.

    Each word adds nodes for the symbols after its common prefix with the previous word.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    offsets = sizes_to_offsets(sizes)
    symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int16)
    symbols[offsets[1:] - 1] += WORD_END
    positions = np.arange(len(symbols), dtype=np.int32)
    word_starts = np.repeat(offsets[:-1].astype(np.int32), sizes)
    prev_word_symbols = np.take(
        symbols,
        positions - np.repeat(np.roll(sizes, 1).astype(np.int32), sizes),
        mode="clip",
    )
    mismatch_positions = np.where(
        (symbols != prev_word_symbols) | (word_starts == 0), positions, -1
    )
    is_new_node = np.maximum.accumulate(mismatch_positions) >= word_starts
    return Trie(symbols[is_new_node], (positions - word_starts)[is_new_node] + 1)


def byte_alphabet() -> list[str]:
    """Return each byte's character in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def build_merge_tables(
    vocab: Mapping[str, int], merges: Sequence[Sequence[str]], end_suffix: str
) -> dict:
    """Build the `TrieEncoder` arguments for a vocabulary, as plain data that can be broadcast."""
    base_tokens = [
        *byte_alphabet(),
        *[character + end_suffix for character in byte_alphabet()],
    ]
    ranks = {token: rank for rank, token in enumerate(base_tokens)}
    token_strings = [chr(symbol) for symbol in range(NUM_SYMBOLS)]
    parts = [None] * NUM_SYMBOLS
    for left, right in merges:
        if left not in ranks or right not in ranks or left + right in ranks:
            raise ValueError(
                f"The merge of {left!r} and {right!r} must make a new token from earlier ones"
            )
        ranks[left + right] = len(parts)
        parts.append((ranks[left], ranks[right]))
        token_strings.append(token_strings[ranks[left]] + token_strings[ranks[right]])
    merged = {pair: rank for rank, pair in enumerate(parts) if pair}

    # A token is reachable only if no earlier merge crosses the boundary between its two parts.
    reachable = set(range(NUM_SYMBOLS))
    for pair, rank in merged.items():
        if reachable.issuperset(pair) and _is_compatible_pair(
            merged, parts, *pair, until=rank
        ):
            reachable.add(rank)
    tokens = {token_strings[rank]: rank for rank in reachable}
    return {
        "tokens": tokens,
        "beginnings": {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        },
        "merged": merged,
        "parts": parts,
        "packed_ids": [struct.pack("<I", vocab[token]) for token in ranks],
    }


class TrieEncoder:
    """Encodes words to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(
        self, tokens: dict, beginnings: set, merged: dict, parts: list, packed_ids: list
    ):
        @lru_cache(_CACHE_SIZE)
        def extend(suffix: str, symbol: int) -> tuple[str, tuple]:
            """Return the longest suffix that is a token prefix, and the tokens ending at `symbol`, longest first."""
            suffix += chr(symbol)
            while suffix not in beginnings:
                suffix = suffix[1:]
            candidates = [suffix[start:] for start in range(len(suffix))]
            return suffix, tuple(
                (tokens[candidate], len(candidate))
                for candidate in candidates
                if candidate in tokens
            )

        @lru_cache(_CACHE_SIZE)
        def may_follow(left: int, right: int) -> bool:
            return left == _NO_TOKEN or _is_compatible_pair(merged, parts, left, right)

        self._extend = extend
        self._may_follow = may_follow
        self._packed_ids = packed_ids

    def encode(self, words: set[str]) -> dict[str, bytes]:
        sorted_words = sorted(words)
        return dict(
            zip(
                sorted_words,
                self._walk(build_trie([word.encode() for word in sorted_words])),
                strict=True,
            )
        )

    def _walk(self, trie: Trie) -> list[bytes]:
        """Return the encoding at each leaf. The state lists track the nodes on the current path, indexed by depth."""
        extend = self._extend
        may_follow = self._may_follow
        packed_ids = self._packed_ids
        num_levels = int(trie.depths.max(initial=0)) + 1
        suffixes = [""] * num_levels
        last_tokens = [_NO_TOKEN] * num_levels
        token_starts = [0] * num_levels
        encodings = []
        for symbol, depth in zip(
            memoryview(trie.symbols), memoryview(trie.depths), strict=True
        ):
            suffixes[depth], candidates = extend(suffixes[depth - 1], symbol)
            for token, size in candidates:
                if may_follow(last_tokens[depth - size], token):
                    last_tokens[depth], token_starts[depth] = token, depth - size
                    break
            if symbol >= WORD_END:
                reversed_ids, end = [], depth
                while end:
                    reversed_ids.append(packed_ids[last_tokens[end]])
                    end = token_starts[end]
                encodings.append(b"".join(reversed_ids[::-1]))
        return encodings


def _is_compatible_pair(
    merged: Mapping, parts: Sequence, left: int, right: int, until: float = math.inf
) -> bool:
    """Return True if no merge ranked before `until` crosses the boundary of two adjacent tokens as they are built.

    Each iteration undoes the later of the two tokens' merges. Merges of equal rank apply left to right, so a merge
    across the boundary has lower priority than the left token's merge and higher priority than the right token's.
    """
    while merged.get((left, right), until) >= until:
        if max(left, right) < NUM_SYMBOLS:
            return True
        if left > right:
            until, left = left, parts[left][1]
        else:
            until, right = right + 1, parts[right][0]
    return False
