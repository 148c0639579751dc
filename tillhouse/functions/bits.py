"""Bitset operations on single 64-bit words and on sparse bitmaps (*masks*) of any size.

A mask maps a block index to a 64-bit word. Only non-empty blocks are stored, so its size scales with the set bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def single_bit(position: Column) -> Column:
    """Return a word with only the bit at `position` (0 to 63) set."""
    return _shift_left(1, position)


def bits_below(bits: Column, position: Column) -> Column:
    """Keep only the bits below `position`, which may be outside the range 0 to 63."""
    masked = bits.bitwiseAND(F.bitwise_not(_shift_left(-1, position)))
    return F.when(position <= 0, 0).when(position >= WORD_BITS, bits).otherwise(masked)


def highest(bits: Column) -> Column:
    """Return the position of the highest set bit, or null if no bit is set."""
    return F.when(bits != 0, F.length(F.bin(bits)) - 1)


def run_starts(bits: Column) -> Column:
    """Keep only the lowest bit of each run of consecutive set bits."""
    return bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))


def block_index(position: Column) -> Column:
    return F.floor(position / WORD_BITS)


def mask_below(mask: Column, position: Column) -> Column:
    lower_blocks = F.map_filter(mask, lambda block, _: block * WORD_BITS < position)
    return F.transform_values(
        lower_blocks, lambda block, bits: bits_below(bits, position - block * WORD_BITS)
    )


def cardinality(mask: Column) -> Column:
    return F.aggregate(
        F.array_compact(F.map_values(mask)),
        F.lit(0),
        lambda acc, bits: acc + F.bit_count(bits),
    )


def intersection_size(mask: Column, other: Column) -> Column:
    """Count the bits that are set in both masks."""
    return cardinality(
        F.map_zip_with(
            mask, other, lambda _, bits, other_bits: bits.bitwiseAND(other_bits)
        )
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), num_bits.cast("int"))
